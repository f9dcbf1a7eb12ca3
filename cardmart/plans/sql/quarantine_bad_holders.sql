-- uses: ch
WITH r AS (
  SELECT SSN, list_filter([
      CASE WHEN FIRST_NAME IS NULL OR LAST_NAME IS NULL THEN 'name' END,
      CASE WHEN RAW_CUST_PHONE IS NULL OR NOT regexp_matches(RAW_CUST_PHONE, '^[0-9]{7}$') THEN 'phone' END,
      CASE WHEN CUST_STATE IS NULL OR NOT regexp_matches(CUST_STATE, '^\p{L}{2}$') THEN 'state' END,
      CASE WHEN CUST_ZIP IS NULL OR NOT regexp_matches(CUST_ZIP, '^[0-9]{5}$') THEN 'zip' END
    ], lambda x: x IS NOT NULL) AS REASONS
  FROM ch
)
SELECT SSN, REASONS FROM r WHERE len(REASONS) > 0
