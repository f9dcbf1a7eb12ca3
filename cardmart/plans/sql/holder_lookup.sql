-- uses: ch
SELECT SSN, FIRST_NAME, MIDDLE_NAME, LAST_NAME, CREDIT_CARD_NO, CUST_CITY, CUST_STATE, CUST_COUNTRY,
       CUST_ZIP, CUST_PHONE, CUST_EMAIL, LAST_UPDATED, FULL_STREET_ADDRESS
FROM ch WHERE SSN = 100777001
