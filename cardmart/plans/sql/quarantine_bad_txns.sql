WITH p AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(YEAR, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(YEAR, '^\s+|\s+$', '', 'g') AS INTEGER) END AS y,
    CASE WHEN regexp_matches(regexp_replace(MONTH, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(MONTH, '^\s+|\s+$', '', 'g') AS INTEGER) END AS m,
    CASE WHEN regexp_matches(regexp_replace(DAY, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(DAY, '^\s+|\s+$', '', 'g') AS INTEGER) END AS d
  FROM card_txns
), r AS (
  SELECT TRANSACTION_ID, RECEIVED_AT,
    CASE WHEN y IS NULL OR m IS NULL OR d IS NULL THEN 'date'
         WHEN CREDIT_CARD_NO IS NULL OR NOT regexp_matches(CREDIT_CARD_NO, '^[0-9]{16}$') THEN 'card'
         WHEN TRANSACTION_TYPE IS NULL OR NOT regexp_matches(TRANSACTION_TYPE, '^\p{L}+$') THEN 'type'
         WHEN TRANSACTION_VALUE IS NULL THEN 'value' END AS REASON
  FROM p
)
SELECT * FROM r WHERE REASON IS NOT NULL
