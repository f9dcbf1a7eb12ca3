-- uses: ct
SELECT CUST_CC_NO, substr(TIMEID, 1, 6) AS STATEMENT_MONTH, count(*) AS TRANSACTION_COUNT,
       CAST(sum(TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct WHERE CUST_CC_NO IS NOT NULL AND TIMEID IS NOT NULL
GROUP BY 1, 2
