-- uses: ct
SELECT count(*) AS TRANSACTION_COUNT, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM ct WHERE TRANSACTION_TYPE = 'Grocery'
