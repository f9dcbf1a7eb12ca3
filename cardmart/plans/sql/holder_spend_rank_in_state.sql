-- uses: ct, ch
WITH t AS (
  SELECT ch.SSN, ch.CUST_STATE, CAST(sum(ct.TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
  FROM ct JOIN ch ON ct.CUST_CC_NO = ch.CREDIT_CARD_NO GROUP BY 1, 2
)
SELECT SSN, CUST_STATE, TOTAL_VALUE,
       CAST(rank() OVER (PARTITION BY CUST_STATE ORDER BY TOTAL_VALUE DESC) AS INTEGER) AS STATE_RANK
FROM t WHERE TOTAL_VALUE IS NOT NULL
