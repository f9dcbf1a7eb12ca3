-- uses: ct, br
SELECT br.BRANCH_CODE, br.BRANCH_CITY, br.BRANCH_STATE, CAST(sum(ct.TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct JOIN br ON ct.BRANCH_CODE = br.BRANCH_CODE
WHERE ct.TRANSACTION_TYPE = 'Healthcare'
GROUP BY 1, 2, 3
HAVING sum(ct.TRANSACTION_VALUE) IS NOT NULL
ORDER BY TOTAL_VALUE DESC, br.BRANCH_CODE LIMIT 1
