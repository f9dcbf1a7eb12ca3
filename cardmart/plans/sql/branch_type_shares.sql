-- uses: ct, br
WITH s AS (SELECT BRANCH_STATE, TRANSACTION_TYPE, count(*) AS N FROM ct JOIN br USING (BRANCH_CODE) GROUP BY ALL)
SELECT s.BRANCH_STATE, s.TRANSACTION_TYPE, s.N, CAST(round(CAST(100 * s.N AS DECIMAL(30, 10)) / t.N + 1e-9, 2) AS DECIMAL(5, 2)) AS PCT
FROM s JOIN (SELECT BRANCH_STATE, sum(N) AS N FROM s GROUP BY 1) t ON s.BRANCH_STATE IS NOT DISTINCT FROM t.BRANCH_STATE
