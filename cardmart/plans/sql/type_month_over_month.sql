-- uses: ct
WITH mt AS (
  SELECT substr(TIMEID, 1, 6) AS MONTH, TRANSACTION_TYPE, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
  FROM ct WHERE TIMEID IS NOT NULL GROUP BY 1, 2
), good AS (
  SELECT *, CAST(substr(MONTH, 1, 4) AS INTEGER) * 12 + CAST(substr(MONTH, 5, 2) AS INTEGER) - 1 AS idx
  FROM mt WHERE regexp_matches(MONTH, '^[0-9]{6}$') AND CAST(substr(MONTH, 5, 2) AS INTEGER) BETWEEN 1 AND 12
)
SELECT a.MONTH, a.TRANSACTION_TYPE, a.TOTAL_VALUE, b.TOTAL_VALUE AS PREV_TOTAL,
       CAST(a.TOTAL_VALUE - b.TOTAL_VALUE AS DECIMAL(21, 2)) AS CHANGE
FROM good a LEFT JOIN good b ON b.idx = a.idx - 1 AND b.TRANSACTION_TYPE IS NOT DISTINCT FROM a.TRANSACTION_TYPE
