-- uses: ch, ed
WITH w AS (
  SELECT SSN_NUM AS SSN, FIELD, NEW_VALUE FROM (
    SELECT *, row_number() OVER (PARTITION BY SSN_NUM, FIELD ORDER BY SEQ DESC) AS rn FROM ed WHERE ERROR IS NULL
  ) WHERE rn = 1
), p AS (
  SELECT SSN,
    max(NEW_VALUE) FILTER (WHERE FIELD = 'FIRST_NAME') AS n_first, max(NEW_VALUE) FILTER (WHERE FIELD = 'MIDDLE_NAME') AS n_middle,
    max(NEW_VALUE) FILTER (WHERE FIELD = 'LAST_NAME') AS n_last, max(NEW_VALUE) FILTER (WHERE FIELD = 'CUST_CITY') AS n_city,
    max(NEW_VALUE) FILTER (WHERE FIELD = 'CUST_STATE') AS n_state, max(NEW_VALUE) FILTER (WHERE FIELD = 'CUST_COUNTRY') AS n_country,
    max(NEW_VALUE) FILTER (WHERE FIELD = 'CUST_ZIP') AS n_zip, max(NEW_VALUE) FILTER (WHERE FIELD = 'CUST_PHONE') AS n_phone,
    max(NEW_VALUE) FILTER (WHERE FIELD = 'CUST_EMAIL') AS n_email, max(NEW_VALUE) FILTER (WHERE FIELD = 'FULL_STREET_ADDRESS') AS n_street
  FROM w GROUP BY SSN
)
SELECT ch.SSN, coalesce(n_first, FIRST_NAME) AS FIRST_NAME, coalesce(n_middle, MIDDLE_NAME) AS MIDDLE_NAME,
       coalesce(n_last, LAST_NAME) AS LAST_NAME, CREDIT_CARD_NO, coalesce(n_city, CUST_CITY) AS CUST_CITY,
       coalesce(n_state, CUST_STATE) AS CUST_STATE, coalesce(n_country, CUST_COUNTRY) AS CUST_COUNTRY,
       coalesce(n_zip, CUST_ZIP) AS CUST_ZIP, coalesce(n_phone, CUST_PHONE) AS CUST_PHONE,
       coalesce(n_email, CUST_EMAIL) AS CUST_EMAIL, LAST_UPDATED, coalesce(n_street, FULL_STREET_ADDRESS) AS FULL_STREET_ADDRESS
FROM ch LEFT JOIN p ON ch.SSN = p.SSN
