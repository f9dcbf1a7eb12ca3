-- uses: ct
SELECT CUST_CC_NO, TRANSACTION_ID, TIMEID, TRANSACTION_VALUE,
       CAST(sum(TRANSACTION_VALUE) OVER (PARTITION BY CUST_CC_NO ORDER BY TIMEID, TRANSACTION_ID
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20, 2)) AS RUNNING_TOTAL
FROM ct WHERE CUST_CC_NO IS NOT NULL AND TIMEID IS NOT NULL
