-- uses: ct, br
SELECT BRANCH_CODE, BRANCH_CITY, BRANCH_STATE FROM br
WHERE BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM ct)
