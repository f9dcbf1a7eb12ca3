-- uses: la
SELECT Income, Property_Area, count(*) AS APPLICATIONS, count(*) FILTER (WHERE Application_Status = 'Y') AS APPROVED,
       CAST(round(CAST(100 * count(*) FILTER (WHERE Application_Status = 'Y') AS DECIMAL(30, 10)) / count(*) + 1e-9, 2) AS DECIMAL(5, 2)) AS PCT_APPROVED
FROM la GROUP BY ALL
