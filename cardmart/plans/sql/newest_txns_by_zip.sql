-- uses: ct, ch
SELECT ct.TRANSACTION_ID, ct.TRANSACTION_TYPE, ct.TRANSACTION_VALUE, ct.CUST_CC_NO, ct.CUST_SSN, ct.BRANCH_CODE, ct.TIMEID
FROM ct JOIN ch ON ct.CUST_CC_NO = ch.CREDIT_CARD_NO
WHERE ch.CUST_ZIP = '34675' AND ct.TIMEID LIKE '201712%'
ORDER BY ct.TIMEID DESC NULLS LAST, ct.TRANSACTION_ID DESC NULLS LAST
LIMIT 20
