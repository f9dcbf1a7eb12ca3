-- uses: ch
WITH c AS (SELECT CUST_STATE, count(*) AS N FROM ch GROUP BY 1)
SELECT CUST_STATE, N, CAST(rank() OVER (ORDER BY N DESC) AS INTEGER) AS RANK FROM c
