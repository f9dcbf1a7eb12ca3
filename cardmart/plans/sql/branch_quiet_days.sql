-- uses: ct, br
WITH used AS (
  SELECT BRANCH_CODE, CAST(try_strptime(TIMEID, '%Y%m%d') AS DATE) AS DAY FROM ct SEMI JOIN br USING (BRANCH_CODE)
  WHERE regexp_matches(TIMEID, '^[0-9]{8}$') AND try_strptime(TIMEID, '%Y%m%d') BETWEEN DATE '2016-01-01' AND DATE '2019-12-31'
), days AS (
  SELECT BRANCH_CODE, CAST(unnest(generate_series(CAST(min(DAY) AS TIMESTAMP), TIMESTAMP '2019-12-31', INTERVAL 1 DAY)) AS DATE) AS DAY
  FROM used GROUP BY 1
), counted AS (
  SELECT BRANCH_CODE, DAY, count(used.DAY) AS N FROM days LEFT JOIN used USING (BRANCH_CODE, DAY) GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER w AS I, count(*) OVER (PARTITION BY BRANCH_CODE, dayofweek(DAY)) AS M
  FROM counted WINDOW w AS (PARTITION BY BRANCH_CODE, dayofweek(DAY) ORDER BY N)
), usual AS (
  SELECT BRANCH_CODE, dayofweek(DAY) AS WEEKDAY, N AS USUAL FROM ranked WHERE I = (M + 1) // 2
)
SELECT BRANCH_CODE, DAY, N AS TRANSACTION_COUNT, USUAL AS USUAL_COUNT
FROM counted JOIN usual USING (BRANCH_CODE) WHERE dayofweek(DAY) = WEEKDAY AND USUAL >= 4 AND N < 0.25 * USUAL
