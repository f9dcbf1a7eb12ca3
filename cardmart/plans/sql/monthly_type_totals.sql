-- uses: ct
SELECT substr(TIMEID, 1, 6) AS MONTH, TRANSACTION_TYPE, count(*) AS TRANSACTION_COUNT,
       CAST(sum(TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct WHERE TIMEID IS NOT NULL
GROUP BY 1, 2
