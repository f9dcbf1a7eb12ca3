SELECT TRANSACTION_ID,
       TRANSACTION_TYPE,
       TRY_CAST(TRANSACTION_VALUE AS DECIMAL(10, 2)) AS TRANSACTION_VALUE,
       CREDIT_CARD_NO AS CUST_CC_NO,
       CUST_SSN,
       BRANCH_CODE,
       CASE WHEN y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL
            THEN printf('%04d%02d%02d', y, m, d) END AS TIMEID
FROM (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(YEAR, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(YEAR, '^\s+|\s+$', '', 'g') AS INTEGER) END AS y,
    CASE WHEN regexp_matches(regexp_replace(MONTH, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(MONTH, '^\s+|\s+$', '', 'g') AS INTEGER) END AS m,
    CASE WHEN regexp_matches(regexp_replace(DAY, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(DAY, '^\s+|\s+$', '', 'g') AS INTEGER) END AS d,
    row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY RECEIVED_AT DESC) AS rn
  FROM card_txns
) WHERE rn = 1
