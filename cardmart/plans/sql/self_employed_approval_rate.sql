-- uses: la
SELECT count(*) AS APPLICATIONS, count(*) FILTER (WHERE Application_Status = 'Y') AS APPROVED,
       CASE WHEN count(*) > 0 THEN CAST(CAST((count(*) FILTER (WHERE Application_Status = 'Y') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS DECIMAL(5, 2)) END AS PCT_APPROVED
FROM la WHERE Self_Employed = 'Yes'
