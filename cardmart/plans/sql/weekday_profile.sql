-- uses: ct
SELECT CAST(isodow(try_strptime(TIMEID, '%Y%m%d')) AS INTEGER) AS WEEKDAY, count(*) AS TRANSACTION_COUNT,
       CAST(sum(TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE,
       avg(CAST(TRANSACTION_VALUE AS DOUBLE)) AS AVG_VALUE
FROM ct
WHERE regexp_matches(TIMEID, '^[0-9]{8}$') AND substr(TIMEID, 1, 4) <> '0000'
  AND try_strptime(TIMEID, '%Y%m%d') IS NOT NULL
GROUP BY 1
