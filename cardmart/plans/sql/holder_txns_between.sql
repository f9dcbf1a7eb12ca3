-- uses: ct, ch
SELECT ct.TRANSACTION_ID, ct.TRANSACTION_TYPE, ct.TRANSACTION_VALUE, ct.TIMEID
FROM ct JOIN ch ON ct.CUST_CC_NO = ch.CREDIT_CARD_NO
WHERE ch.SSN = 100777001 AND ct.TIMEID BETWEEN '20171201' AND '20180131'
ORDER BY ct.TIMEID DESC NULLS LAST, ct.TRANSACTION_ID DESC NULLS LAST
