-- uses: rd
WITH r AS (
  SELECT TRANSACTION_ID, date_trunc('hour', timezone('UTC', RECEIVED_AT)) AS WINDOW_START,
    CASE WHEN regexp_matches(TIMEID, '^[0-9]{8}$') AND substr(TIMEID, 1, 4) <> '0000' AND try_strptime(TIMEID, '%Y%m%d') IS NOT NULL
          AND date_diff('day', CAST(try_strptime(TIMEID, '%Y%m%d') AS DATE), CAST(timezone('UTC', RECEIVED_AT) AS DATE)) > 30
         THEN 1 ELSE 0 END AS late
  FROM rd
)
SELECT WINDOW_START, count(*) AS ROWS, count(DISTINCT TRANSACTION_ID) AS DISTINCT_IDS, CAST(sum(late) AS BIGINT) AS LATE_ROWS
FROM r GROUP BY 1
