-- uses: la
SELECT Property_Area, Income, Credit_History,
       CAST(grouping(Property_Area, Income, Credit_History) AS INTEGER) AS LEVEL,
       count(*) AS APPLICATIONS, count(*) FILTER (WHERE Application_Status = 'Y') AS APPROVED,
       CAST(CAST((count(*) FILTER (WHERE Application_Status = 'Y') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS DECIMAL(5, 2)) AS PCT_APPROVED
FROM la GROUP BY CUBE (Property_Area, Income, Credit_History)
