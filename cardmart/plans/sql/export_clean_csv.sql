-- uses: br
SELECT CAST(BRANCH_CODE AS VARCHAR) AS BRANCH_CODE, nullif(BRANCH_NAME, '') AS BRANCH_NAME,
       nullif(BRANCH_STREET, '') AS BRANCH_STREET, nullif(BRANCH_CITY, '') AS BRANCH_CITY,
       nullif(BRANCH_STATE, '') AS BRANCH_STATE, nullif(BRANCH_ZIP, '') AS BRANCH_ZIP,
       nullif(BRANCH_PHONE, '') AS BRANCH_PHONE, strftime(LAST_UPDATED, '%Y-%m-%d %H:%M:%S') AS LAST_UPDATED
FROM br
