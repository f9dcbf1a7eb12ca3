-- uses: ct
SELECT TRANSACTION_ID, TRANSACTION_TYPE, TRANSACTION_VALUE, TIMEID,
       count(*) OVER () AS TRANSACTION_COUNT,
       CAST(sum(TRANSACTION_VALUE) OVER () AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct
WHERE CUST_CC_NO = '4990534748853624' AND TIMEID LIKE '201712%'
ORDER BY TIMEID DESC NULLS LAST, TRANSACTION_ID DESC NULLS LAST
