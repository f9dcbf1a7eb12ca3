-- uses: ct
WITH c AS (SELECT CUST_CC_NO, count(*) AS EST_COUNT FROM ct WHERE CUST_CC_NO IS NOT NULL GROUP BY 1)
SELECT CUST_CC_NO, EST_COUNT FROM c
WHERE EST_COUNT * 100 >= (SELECT count(*) FROM ct WHERE CUST_CC_NO IS NOT NULL)
