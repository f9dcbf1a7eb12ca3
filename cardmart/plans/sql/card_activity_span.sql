-- uses: ct
SELECT CUST_CC_NO, count(*) AS TRANSACTION_COUNT, min(TIMEID) AS FIRST_TIMEID, max(TIMEID) AS LAST_TIMEID
FROM ct WHERE CUST_CC_NO IS NOT NULL GROUP BY CUST_CC_NO
