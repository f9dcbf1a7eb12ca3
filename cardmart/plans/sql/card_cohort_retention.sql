-- uses: ct
WITH m AS (SELECT DISTINCT CUST_CC_NO, substr(TIMEID, 1, 6) AS MONTH FROM ct
           WHERE CUST_CC_NO IS NOT NULL AND regexp_matches(substr(TIMEID, 1, 6), '^[0-9]{4}(0[1-9]|1[0-2])$')),
c AS (SELECT CUST_CC_NO, min(MONTH) AS COHORT FROM m GROUP BY 1),
s AS (SELECT COHORT, count(*) AS N FROM c GROUP BY 1),
a AS (SELECT COHORT, CAST((CAST(substr(MONTH, 1, 4) AS INTEGER) - CAST(substr(COHORT, 1, 4) AS INTEGER)) * 12
                          + CAST(substr(MONTH, 5) AS INTEGER) - CAST(substr(COHORT, 5) AS INTEGER) AS INTEGER) AS MONTHS_SINCE, count(*) AS N
      FROM m JOIN c USING (CUST_CC_NO) GROUP BY ALL)
SELECT COHORT, MONTHS_SINCE, s.N AS COHORT_CARDS, a.N AS ACTIVE_CARDS,
       CAST(round(CAST(100 * a.N AS DECIMAL(30, 10)) / s.N + 1e-9, 2) AS DECIMAL(5, 2)) AS PCT_ACTIVE
FROM a JOIN s USING (COHORT)
