SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
       CASE WHEN regexp_matches(regexp_replace(COALESCE(BRANCH_ZIP, '99999'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN printf('%05d', TRY_CAST(regexp_replace(COALESCE(BRANCH_ZIP, '99999'), '^\s+|\s+$', '', 'g') AS INTEGER))
       END AS BRANCH_ZIP,
       '(' || substr(BRANCH_PHONE, 1, 3) || ')' || substr(BRANCH_PHONE, 4, 3) || '-' || substr(BRANCH_PHONE, 7, 4) AS BRANCH_PHONE,
       TRY_CAST(substr(LAST_UPDATED, 1, 19) AS TIMESTAMP) AS LAST_UPDATED
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY BRANCH_CODE
    ORDER BY TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) DESC NULLS LAST,
             BRANCH_NAME DESC NULLS LAST, BRANCH_STREET DESC NULLS LAST, BRANCH_CITY DESC NULLS LAST,
             BRANCH_STATE DESC NULLS LAST, BRANCH_ZIP DESC NULLS LAST, BRANCH_PHONE DESC NULLS LAST,
             LAST_UPDATED DESC NULLS LAST) AS rn
  FROM bank_branches
) WHERE rn = 1
