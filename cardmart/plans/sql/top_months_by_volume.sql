-- uses: ct
WITH m AS (
  SELECT substr(TIMEID, 1, 6) AS MONTH, count(*) AS TRANSACTION_COUNT, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
  FROM ct WHERE TIMEID IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY TRANSACTION_COUNT DESC, MONTH) AS INTEGER) AS RANK, MONTH, TRANSACTION_COUNT, TOTAL_VALUE
FROM m ORDER BY TRANSACTION_COUNT DESC, MONTH LIMIT 3
