SELECT 'bank_branches' AS TABLE_NAME, CAST(BRANCH_CODE AS VARCHAR) AS KEY_VALUE, count(*) AS ROW_COUNT
FROM bank_branches GROUP BY BRANCH_CODE HAVING count(*) > 1 OR BRANCH_CODE IS NULL
UNION ALL
SELECT 'card_txns', CAST(TRANSACTION_ID AS VARCHAR), count(*) FROM card_txns GROUP BY TRANSACTION_ID
HAVING count(*) > 1 OR TRANSACTION_ID IS NULL
UNION ALL
SELECT 'card_holders', CAST(SSN AS VARCHAR), count(*) FROM card_holders GROUP BY SSN HAVING count(*) > 1 OR SSN IS NULL
UNION ALL
SELECT 'loan_apps', Application_ID, count(*) FROM loan_apps GROUP BY Application_ID
HAVING count(*) > 1 OR Application_ID IS NULL
