-- uses: ch, ed
SELECT SEQ, coalesce(ERROR, CASE WHEN SSN_NUM NOT IN (SELECT SSN FROM ch) THEN 'unmatched' END) AS REASON
FROM ed
WHERE coalesce(ERROR, CASE WHEN SSN_NUM NOT IN (SELECT SSN FROM ch) THEN 'unmatched' END) IS NOT NULL
