-- uses: la
WITH e AS (SELECT *, CASE WHEN Application_Status = 'Y' THEN 1 ELSE 0 END AS y,
                  avg(CASE WHEN Application_Status = 'Y' THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY Credit_History, Income) AS p FROM la),
g AS (SELECT 'Gender' AS ATTRIBUTE, Gender AS GROUP_VALUE, y, p FROM e
      UNION ALL SELECT 'Married', Married, y, p FROM e
      UNION ALL SELECT 'Dependents', Dependents, y, p FROM e
      UNION ALL SELECT 'Education', Education, y, p FROM e
      UNION ALL SELECT 'Self_Employed', Self_Employed, y, p FROM e
      UNION ALL SELECT 'Property_Area', Property_Area, y, p FROM e)
SELECT ATTRIBUTE, GROUP_VALUE, count(*) AS APPLICATIONS, sum(y) AS APPROVED, sum(p) AS EXPECTED_APPROVED,
       sum(y) / nullif(sum(p), 0) AS RATIO
FROM g GROUP BY ALL
