SELECT SSN,
       array_to_string(list_transform(string_split(lower(FIRST_NAME), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS FIRST_NAME,
       lower(MIDDLE_NAME) AS MIDDLE_NAME,
       array_to_string(list_transform(string_split(lower(LAST_NAME), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS LAST_NAME,
       CREDIT_CARD_NO, CUST_CITY, CUST_STATE, CUST_COUNTRY,
       CASE WHEN regexp_matches(regexp_replace(CUST_ZIP, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN printf('%05d', TRY_CAST(regexp_replace(CUST_ZIP, '^\s+|\s+$', '', 'g') AS INTEGER)) END AS CUST_ZIP,
       '(000)' || substr(CUST_PHONE, 1, 3) || '-' || substr(CUST_PHONE, 4, 4) AS CUST_PHONE,
       CUST_EMAIL,
       TRY_CAST(substr(LAST_UPDATED, 1, 19) AS TIMESTAMP) AS LAST_UPDATED,
       APT_NO || ' ' || STREET_NAME AS FULL_STREET_ADDRESS,
       STREET_NAME AS RAW_STREET_NAME, APT_NO AS RAW_APT_NO, CUST_PHONE AS RAW_CUST_PHONE,
       TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) AS RAW_INSTANT
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY SSN
    ORDER BY TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) DESC NULLS LAST,
             FIRST_NAME DESC NULLS LAST, MIDDLE_NAME DESC NULLS LAST, LAST_NAME DESC NULLS LAST,
             CREDIT_CARD_NO DESC NULLS LAST, STREET_NAME DESC NULLS LAST, APT_NO DESC NULLS LAST,
             CUST_CITY DESC NULLS LAST, CUST_STATE DESC NULLS LAST, CUST_COUNTRY DESC NULLS LAST,
             CUST_ZIP DESC NULLS LAST, CUST_PHONE DESC NULLS LAST, CUST_EMAIL DESC NULLS LAST,
             LAST_UPDATED DESC NULLS LAST) AS rn
  FROM card_holders
) WHERE rn = 1
