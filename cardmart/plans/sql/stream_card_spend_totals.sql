-- uses: ct
SELECT CUST_CC_NO, count(*) AS TRANSACTION_COUNT, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct WHERE CUST_CC_NO IS NOT NULL GROUP BY 1
