-- uses: ct, br
WITH r AS (SELECT * FROM ct WHERE TRANSACTION_TYPE IS NOT NULL AND TRANSACTION_VALUE IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY TRANSACTION_TYPE ORDER BY TRANSACTION_VALUE) AS rn,
             count(*) OVER (PARTITION BY TRANSACTION_TYPE) AS n FROM r),
med AS (SELECT TRANSACTION_TYPE, TRANSACTION_VALUE AS med FROM s WHERE rn = (n + 1) // 2),
d AS (SELECT r.TRANSACTION_ID, r.TRANSACTION_TYPE, r.TRANSACTION_VALUE, med.med,
             abs(r.TRANSACTION_VALUE - med.med) AS dev FROM r JOIN med ON r.TRANSACTION_TYPE = med.TRANSACTION_TYPE),
ds AS (SELECT *, row_number() OVER (PARTITION BY TRANSACTION_TYPE ORDER BY dev) AS rn2,
              count(*) OVER (PARTITION BY TRANSACTION_TYPE) AS n2 FROM d),
mad AS (SELECT TRANSACTION_TYPE, dev AS mad FROM ds WHERE rn2 = (n2 + 1) // 2),
o AS (SELECT CUST_CC_NO, count(*) AS n FROM ct WHERE TRANSACTION_ID IN (
        SELECT TRANSACTION_ID FROM d JOIN mad ON d.TRANSACTION_TYPE = mad.TRANSACTION_TYPE WHERE d.dev > 10 * mad.mad) GROUP BY 1),
b AS (SELECT CUST_CC_NO, count(*) AS n FROM (SELECT CUST_CC_NO FROM ct WHERE TIMEID IS NOT NULL GROUP BY CUST_CC_NO, TIMEID HAVING count(*) > 5) GROUP BY 1),
f AS (SELECT CUST_CC_NO, count(*) AS n FROM (SELECT CUST_CC_NO FROM ct JOIN br USING (BRANCH_CODE) WHERE TIMEID IS NOT NULL
        GROUP BY CUST_CC_NO, TIMEID HAVING count(DISTINCT upper(trim(BRANCH_STATE))) > 1) GROUP BY 1),
c AS (SELECT CUST_CC_NO, sum(k) AS n FROM (SELECT CUST_CC_NO, count(*) AS k FROM ct WHERE TIMEID IS NOT NULL AND TRANSACTION_VALUE > 0
        GROUP BY CUST_CC_NO, BRANCH_CODE, TIMEID, TRANSACTION_VALUE HAVING count(*) > 1) GROUP BY 1)
SELECT k.CUST_CC_NO, coalesce(b.n, 0) AS BUSY_DAYS, coalesce(f.n, 0) AS FAR_DAYS, coalesce(o.n, 0) AS OUTLIERS, coalesce(c.n, 0) AS REPEATED_CHARGES
FROM (SELECT DISTINCT CUST_CC_NO FROM ct WHERE CUST_CC_NO IS NOT NULL) k
LEFT JOIN b USING (CUST_CC_NO) LEFT JOIN f USING (CUST_CC_NO) LEFT JOIN o USING (CUST_CC_NO) LEFT JOIN c USING (CUST_CC_NO)
WHERE coalesce(b.n, f.n, o.n, c.n) IS NOT NULL
