SELECT SEQ, FIELD, VALUE2,
  CASE WHEN regexp_matches(s, '^[0-9]{9}$') THEN CAST(s AS BIGINT) END AS SSN_NUM,
  CASE WHEN FIELD IS NULL OR FIELD NOT IN ('FIRST_NAME', 'MIDDLE_NAME', 'LAST_NAME', 'CUST_CITY', 'CUST_STATE',
                                           'CUST_COUNTRY', 'CUST_ZIP', 'CUST_PHONE', 'CUST_EMAIL', 'FULL_STREET_ADDRESS') THEN 'field'
       WHEN s IS NULL OR NOT regexp_matches(s, '^[0-9]{9}$') THEN 'ssn'
       WHEN v IS NULL THEN 'value'
       WHEN FIELD IN ('FIRST_NAME', 'LAST_NAME', 'MIDDLE_NAME') AND NOT regexp_matches(v, '^\p{L}+$') THEN 'value'
       WHEN FIELD = 'FULL_STREET_ADDRESS' AND (NOT regexp_matches(v, '^[0-9]+$') OR VALUE2 IS NULL) THEN 'value'
       WHEN FIELD = 'CUST_STATE' AND NOT regexp_matches(upper(v), '^\p{L}{2}$') THEN 'value'
       WHEN FIELD = 'CUST_ZIP' AND NOT regexp_matches(v, '^[0-9]{5}$') THEN 'value'
       WHEN FIELD = 'CUST_PHONE' AND NOT regexp_matches(v, '^[0-9]{10}$') THEN 'value'
  END AS ERROR,
  CASE WHEN FIELD IN ('FIRST_NAME', 'LAST_NAME', 'CUST_CITY', 'CUST_COUNTRY') THEN upper(v[1:1]) || lower(v[2:])
       WHEN FIELD = 'MIDDLE_NAME' THEN lower(v)
       WHEN FIELD = 'CUST_STATE' THEN upper(v)
       WHEN FIELD = 'FULL_STREET_ADDRESS' THEN v || ' ' || VALUE2
       WHEN FIELD = 'CUST_PHONE' THEN '(' || substr(v, 1, 3) || ')' || substr(v, 4, 3) || '-' || substr(v, 7, 4)
       ELSE v END AS NEW_VALUE
FROM (SELECT *, regexp_replace(SSN, '^\s+|\s+$', '', 'g') AS s, regexp_replace(VALUE, '^\s+|\s+$', '', 'g') AS v
      FROM holder_edits)
