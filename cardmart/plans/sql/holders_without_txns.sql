-- uses: ct, ch
SELECT SSN, CREDIT_CARD_NO FROM ch
WHERE CREDIT_CARD_NO IS NULL OR CREDIT_CARD_NO NOT IN (SELECT CUST_CC_NO FROM ct WHERE CUST_CC_NO IS NOT NULL)
