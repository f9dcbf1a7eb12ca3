-- uses: la
SELECT count(*) AS APPLICATIONS, count(*) FILTER (WHERE Application_Status = 'N') AS REJECTED,
       CASE WHEN count(*) > 0 THEN CAST(CAST((count(*) FILTER (WHERE Application_Status = 'N') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS DECIMAL(5, 2)) END AS PCT_REJECTED
FROM la WHERE Married = 'Yes' AND Gender = 'Male'
