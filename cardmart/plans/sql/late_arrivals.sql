WITH d AS (
  SELECT DISTINCT ON (TRANSACTION_ID, RECEIVED_AT) TRANSACTION_ID, RECEIVED_AT, TRANSACTION_VALUE,
    CASE WHEN regexp_matches(regexp_replace(YEAR, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(YEAR, '^\s+|\s+$', '', 'g') AS INTEGER) END AS y,
    CASE WHEN regexp_matches(regexp_replace(MONTH, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(MONTH, '^\s+|\s+$', '', 'g') AS INTEGER) END AS m,
    CASE WHEN regexp_matches(regexp_replace(DAY, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(DAY, '^\s+|\s+$', '', 'g') AS INTEGER) END AS dd
  FROM card_txns
), k AS (
  SELECT *, printf('%04d%02d%02d', y, m, dd) AS TIMEID FROM d WHERE y IS NOT NULL AND m IS NOT NULL AND dd IS NOT NULL
)
SELECT CAST(date_diff('day', CAST(try_strptime(TIMEID, '%Y%m%d') AS DATE), CAST(timezone('UTC', RECEIVED_AT) AS DATE)) AS INTEGER) AS DAYS_LATE,
       count(*) AS DELIVERIES, CAST(sum(TRY_CAST(TRANSACTION_VALUE AS DECIMAL(10, 2))) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM k
WHERE regexp_matches(TIMEID, '^[0-9]{8}$') AND substr(TIMEID, 1, 4) <> '0000' AND try_strptime(TIMEID, '%Y%m%d') IS NOT NULL
GROUP BY 1
