-- uses: ct
WITH c AS (SELECT TRANSACTION_TYPE, count(*) AS N FROM ct GROUP BY 1)
SELECT TRANSACTION_TYPE, N,
       CAST(CAST((N * 20000 + sum(N) OVER ()) // (2 * sum(N) OVER ()) AS DOUBLE) / 100 AS DECIMAL(5, 2)) AS PCT
FROM c
