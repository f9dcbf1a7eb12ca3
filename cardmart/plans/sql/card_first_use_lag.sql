-- uses: ct, ch
WITH f AS (SELECT CUST_CC_NO, min(CAST(try_strptime(TIMEID, '%Y%m%d') AS DATE)) AS FIRST_USE FROM ct
           WHERE regexp_matches(TIMEID, '^[0-9]{8}$') AND substr(TIMEID, 1, 4) <> '0000' GROUP BY 1)
SELECT SSN, CREDIT_CARD_NO, FIRST_USE, date_diff('day', CAST(LAST_UPDATED AS DATE), FIRST_USE) AS LAG_DAYS
FROM ch LEFT JOIN f ON CREDIT_CARD_NO = CUST_CC_NO
