-- uses: ct
SELECT TRANSACTION_ID, TRANSACTION_TYPE, TRANSACTION_VALUE, CUST_CC_NO, CUST_SSN, BRANCH_CODE, TIMEID FROM ct
