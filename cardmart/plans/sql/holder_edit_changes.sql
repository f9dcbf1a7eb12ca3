-- uses: ch, ed
WITH w AS (
  SELECT SSN_NUM AS SSN, FIELD, NEW_VALUE, SEQ AS LAST_SEQ FROM (
    SELECT *, row_number() OVER (PARTITION BY SSN_NUM, FIELD ORDER BY SEQ DESC) AS rn FROM ed WHERE ERROR IS NULL
  ) WHERE rn = 1
), o AS (
  SELECT w.SSN, w.FIELD, w.NEW_VALUE, w.LAST_SEQ,
    CASE w.FIELD WHEN 'FIRST_NAME' THEN ch.FIRST_NAME WHEN 'MIDDLE_NAME' THEN ch.MIDDLE_NAME
      WHEN 'LAST_NAME' THEN ch.LAST_NAME WHEN 'CUST_CITY' THEN ch.CUST_CITY WHEN 'CUST_STATE' THEN ch.CUST_STATE
      WHEN 'CUST_COUNTRY' THEN ch.CUST_COUNTRY WHEN 'CUST_ZIP' THEN ch.CUST_ZIP WHEN 'CUST_PHONE' THEN ch.CUST_PHONE
      WHEN 'CUST_EMAIL' THEN ch.CUST_EMAIL WHEN 'FULL_STREET_ADDRESS' THEN ch.FULL_STREET_ADDRESS END AS OLD_VALUE
  FROM w JOIN ch ON w.SSN = ch.SSN
)
SELECT SSN, FIELD, OLD_VALUE, NEW_VALUE, LAST_SEQ FROM o WHERE OLD_VALUE IS DISTINCT FROM NEW_VALUE
