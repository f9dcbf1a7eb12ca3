-- uses: ct, ch
WITH h AS (SELECT CREDIT_CARD_NO, list_sort(list(SSN)) AS HOLDER_SSNS FROM ch WHERE CREDIT_CARD_NO IS NOT NULL GROUP BY 1)
SELECT ct.TRANSACTION_ID, ct.CUST_CC_NO, ct.CUST_SSN, h.HOLDER_SSNS
FROM ct JOIN h ON ct.CUST_CC_NO = h.CREDIT_CARD_NO
WHERE NOT list_contains(h.HOLDER_SSNS, ct.CUST_SSN)
