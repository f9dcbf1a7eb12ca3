-- uses: ch
SELECT CREDIT_CARD_NO, count(*) AS HOLDER_COUNT, list_sort(list(SSN)) AS SSNS
FROM ch WHERE CREDIT_CARD_NO IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
