-- uses: ct, br
SELECT CASE grouping(br.BRANCH_STATE, br.BRANCH_CODE) WHEN 0 THEN 'branch' WHEN 1 THEN 'state' ELSE 'all' END AS LEVEL,
       br.BRANCH_STATE, br.BRANCH_CODE, count(*) AS TRANSACTION_COUNT,
       CAST(sum(ct.TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct JOIN br ON ct.BRANCH_CODE = br.BRANCH_CODE
GROUP BY ROLLUP (br.BRANCH_STATE, br.BRANCH_CODE)
