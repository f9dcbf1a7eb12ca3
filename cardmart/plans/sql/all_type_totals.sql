-- uses: ct
SELECT TRANSACTION_TYPE, count(*) AS TRANSACTION_COUNT, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct GROUP BY TRANSACTION_TYPE
