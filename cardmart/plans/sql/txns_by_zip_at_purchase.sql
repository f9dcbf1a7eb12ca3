-- uses: ct, ch, hh
WITH pairs AS (
  SELECT c.SSN, c.CUST_ZIP AS NOW_ZIP, t.TRANSACTION_VALUE, try_strptime(t.TIMEID, '%Y%m%d') AS DAY
  FROM ct t JOIN ch c ON t.CUST_CC_NO = c.CREDIT_CARD_NO
  WHERE regexp_matches(t.TIMEID, '^[0-9]{8}$') AND try_strptime(t.TIMEID, '%Y%m%d') IS NOT NULL
)
SELECT CASE WHEN NOT EXISTS (FROM hh WHERE hh.SSN = p.SSN) THEN NOW_ZIP ELSE coalesce(
         (SELECT {'z': CUST_ZIP} FROM hh WHERE hh.SSN = p.SSN AND hh.VALID_FROM < CAST(p.DAY AS TIMESTAMPTZ) + INTERVAL 1 DAY
          ORDER BY VALID_FROM DESC LIMIT 1),
         (SELECT {'z': CUST_ZIP} FROM hh WHERE hh.SSN = p.SSN ORDER BY VALID_FROM LIMIT 1)).z END AS CUST_ZIP,
       count(*) AS TRANSACTION_COUNT, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM pairs p GROUP BY 1
