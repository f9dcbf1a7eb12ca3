-- uses: ct, ch
SELECT TRANSACTION_ID, TRANSACTION_TYPE, TRANSACTION_VALUE, CUST_CC_NO, CUST_SSN, BRANCH_CODE, TIMEID
FROM ct WHERE CUST_CC_NO IS NULL OR CUST_CC_NO NOT IN (SELECT CREDIT_CARD_NO FROM ch WHERE CREDIT_CARD_NO IS NOT NULL)
