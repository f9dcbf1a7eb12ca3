-- uses: ct
SELECT CUST_CC_NO, CAST(POSITION AS INTEGER) AS POSITION, TRANSACTION_ID, TIMEID, TRANSACTION_VALUE FROM (
  SELECT *, row_number() OVER (PARTITION BY CUST_CC_NO ORDER BY TIMEID DESC NULLS LAST, TRANSACTION_ID DESC) AS POSITION
  FROM ct WHERE CUST_CC_NO IS NOT NULL
) WHERE POSITION <= 5
