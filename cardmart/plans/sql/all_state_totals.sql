-- uses: ct, br
SELECT br.BRANCH_STATE, count(*) AS TRANSACTION_COUNT, CAST(sum(ct.TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct JOIN br ON ct.BRANCH_CODE = br.BRANCH_CODE
GROUP BY br.BRANCH_STATE
