-- uses: ct
WITH r AS (SELECT * FROM ct WHERE TRANSACTION_TYPE IS NOT NULL AND TRANSACTION_VALUE IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY TRANSACTION_TYPE ORDER BY TRANSACTION_VALUE) AS rn,
             count(*) OVER (PARTITION BY TRANSACTION_TYPE) AS n FROM r),
med AS (SELECT TRANSACTION_TYPE, TRANSACTION_VALUE AS med FROM s WHERE rn = (n + 1) // 2),
d AS (SELECT r.TRANSACTION_ID, r.TRANSACTION_TYPE, r.TRANSACTION_VALUE, med.med,
             abs(r.TRANSACTION_VALUE - med.med) AS dev FROM r JOIN med ON r.TRANSACTION_TYPE = med.TRANSACTION_TYPE),
ds AS (SELECT *, row_number() OVER (PARTITION BY TRANSACTION_TYPE ORDER BY dev) AS rn2,
              count(*) OVER (PARTITION BY TRANSACTION_TYPE) AS n2 FROM d),
mad AS (SELECT TRANSACTION_TYPE, dev AS mad FROM ds WHERE rn2 = (n2 + 1) // 2)
SELECT d.TRANSACTION_ID, d.TRANSACTION_TYPE, d.TRANSACTION_VALUE, CAST(d.med AS DECIMAL(10, 2)) AS TYPE_MEDIAN,
       CAST(mad.mad AS DECIMAL(10, 2)) AS TYPE_MAD
FROM d JOIN mad ON d.TRANSACTION_TYPE = mad.TRANSACTION_TYPE
WHERE d.dev > 10 * mad.mad
