-- uses: ct, ch
SELECT ch.SSN, substr(ct.TIMEID, 1, 6) AS MONTH, count(*) AS TRANSACTION_COUNT,
       CAST(sum(ct.TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct JOIN ch ON ct.CUST_CC_NO = ch.CREDIT_CARD_NO
WHERE ct.TIMEID IS NOT NULL
GROUP BY 1, 2
