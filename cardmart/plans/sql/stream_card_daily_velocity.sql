-- uses: ct
SELECT CUST_CC_NO, TIMEID, count(*) AS TRANSACTION_COUNT
FROM ct WHERE CUST_CC_NO IS NOT NULL AND TIMEID IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 5
