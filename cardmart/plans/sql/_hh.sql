WITH v AS (
  SELECT *, TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) AS inst,
    row_number() OVER (
      PARTITION BY SSN, TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ)
      ORDER BY FIRST_NAME DESC NULLS LAST, MIDDLE_NAME DESC NULLS LAST, LAST_NAME DESC NULLS LAST,
               CREDIT_CARD_NO DESC NULLS LAST, STREET_NAME DESC NULLS LAST, APT_NO DESC NULLS LAST,
               CUST_CITY DESC NULLS LAST, CUST_STATE DESC NULLS LAST, CUST_COUNTRY DESC NULLS LAST,
               CUST_ZIP DESC NULLS LAST, CUST_PHONE DESC NULLS LAST, CUST_EMAIL DESC NULLS LAST,
               LAST_UPDATED DESC NULLS LAST) AS rn
  FROM card_holders WHERE TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) IS NOT NULL
)
SELECT SSN, inst AS VALID_FROM, lead(inst) OVER (PARTITION BY SSN ORDER BY inst) AS VALID_TO,
       lead(inst) OVER (PARTITION BY SSN ORDER BY inst) IS NULL AS IS_CURRENT,
       APT_NO || ' ' || STREET_NAME AS FULL_STREET_ADDRESS,
       CASE WHEN regexp_matches(regexp_replace(CUST_ZIP, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN printf('%05d', TRY_CAST(regexp_replace(CUST_ZIP, '^\s+|\s+$', '', 'g') AS INTEGER)) END AS CUST_ZIP,
       '(000)' || substr(CUST_PHONE, 1, 3) || '-' || substr(CUST_PHONE, 4, 4) AS CUST_PHONE
FROM v WHERE rn = 1
