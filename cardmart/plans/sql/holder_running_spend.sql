-- uses: ct, ch
SELECT ch.SSN, ct.TRANSACTION_ID, ct.TIMEID, ct.TRANSACTION_VALUE,
       CAST(sum(ct.TRANSACTION_VALUE) OVER (PARTITION BY ch.SSN ORDER BY ct.TIMEID, ct.TRANSACTION_ID
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20, 2)) AS RUNNING_TOTAL
FROM ct JOIN ch ON ct.CUST_CC_NO = ch.CREDIT_CARD_NO
WHERE ct.TIMEID IS NOT NULL
