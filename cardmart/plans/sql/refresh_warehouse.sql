-- uses: ct, ch, br, la
SELECT 'branch' AS TABLE_NAME, count(*) AS ROW_COUNT FROM br
UNION ALL SELECT 'credit', count(*) FROM ct
UNION ALL SELECT 'customer', count(*) FROM ch
UNION ALL SELECT 'loan', count(*) FROM la
