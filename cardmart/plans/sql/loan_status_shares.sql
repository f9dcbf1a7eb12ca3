-- uses: la
WITH c AS (SELECT Application_Status, count(*) AS N FROM la GROUP BY 1)
SELECT Application_Status, N,
       CAST(CAST((N * 20000 + sum(N) OVER ()) // (2 * sum(N) OVER ()) AS DOUBLE) / 100 AS DECIMAL(5, 2)) AS PCT
FROM c
