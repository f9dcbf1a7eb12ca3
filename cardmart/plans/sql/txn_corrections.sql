WITH d AS (SELECT DISTINCT TRANSACTION_ID, RECEIVED_AT, TRY_CAST(TRANSACTION_VALUE AS DECIMAL(10, 2)) AS V FROM card_txns)
SELECT TRANSACTION_ID, count(*) AS DELIVERIES, arg_min({'v': V}, RECEIVED_AT).v AS FIRST_VALUE, arg_max({'v': V}, RECEIVED_AT).v AS LAST_VALUE
FROM d GROUP BY 1 HAVING count(*) >= 2
