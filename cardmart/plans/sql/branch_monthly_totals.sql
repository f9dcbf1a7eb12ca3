-- uses: ct, br
SELECT ct.BRANCH_CODE, br.BRANCH_STATE, substr(ct.TIMEID, 1, 6) AS MONTH, count(*) AS TRANSACTION_COUNT,
       CAST(sum(ct.TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct JOIN br ON ct.BRANCH_CODE = br.BRANCH_CODE
WHERE ct.TIMEID IS NOT NULL
GROUP BY 1, 2, 3
