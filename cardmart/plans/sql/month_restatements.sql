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
  SELECT *, CASE WHEN y IS NOT NULL AND m IS NOT NULL AND dd IS NOT NULL THEN substr(printf('%04d%02d%02d', y, m, dd), 1, 6) END AS MONTH,
         TRY_CAST(TRANSACTION_VALUE AS DECIMAL(10, 2)) AS v FROM d
),
months AS (SELECT DISTINCT MONTH, timezone('UTC', CAST(try_strptime(MONTH || '01', '%Y%m%d') AS TIMESTAMP) + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS closed
           FROM k WHERE regexp_matches(MONTH, '^[0-9]{4}(0[1-9]|1[0-2])$')),
c AS (SELECT months.MONTH, arg_max(struct_pack(m := k.MONTH, v := k.v), RECEIVED_AT) AS row FROM months JOIN k ON RECEIVED_AT < closed
      GROUP BY months.MONTH, TRANSACTION_ID),
cs AS (SELECT MONTH, count(*) AS n, coalesce(sum(row.v), 0) AS v FROM c WHERE row.m = MONTH GROUP BY 1),
f AS (SELECT arg_max(struct_pack(m := MONTH, v := v), RECEIVED_AT) AS row FROM k GROUP BY TRANSACTION_ID),
fs AS (SELECT row.m AS MONTH, count(*) AS n, coalesce(sum(row.v), 0) AS v FROM f GROUP BY 1)
SELECT MONTH, coalesce(cs.n, 0) AS CLOSE_COUNT, CAST(coalesce(cs.v, 0) AS DECIMAL(20, 2)) AS CLOSE_VALUE, coalesce(fs.n, 0) AS FINAL_COUNT,
       CAST(coalesce(fs.v, 0) AS DECIMAL(20, 2)) AS FINAL_VALUE, CAST(coalesce(fs.v, 0) - coalesce(cs.v, 0) AS DECIMAL(21, 2)) AS CHANGE
FROM months LEFT JOIN cs USING (MONTH) LEFT JOIN fs USING (MONTH) WHERE coalesce(cs.n, fs.n) IS NOT NULL
