-- uses: ct, ch, br
WITH homes AS (
  SELECT CREDIT_CARD_NO AS CARD, list(DISTINCT upper(regexp_replace(CUST_STATE, '^\s+|\s+$', '', 'g'))) AS HOMES
  FROM ch WHERE CUST_STATE IS NOT NULL GROUP BY 1
), used AS (
  SELECT CARD, CAST(try_strptime(TIMEID, '%Y%m%d') AS DATE) AS DAY, TRANSACTION_ID, TRANSACTION_VALUE,
         upper(regexp_replace(BRANCH_STATE, '^\s+|\s+$', '', 'g')) AS STATE, list_contains(HOMES, STATE) AS HOME
  FROM ct JOIN homes ON CUST_CC_NO = CARD JOIN br USING (BRANCH_CODE)
  WHERE BRANCH_STATE IS NOT NULL AND regexp_matches(TIMEID, '^[0-9]{8}$') AND try_strptime(TIMEID, '%Y%m%d') IS NOT NULL
), away AS (
  SELECT CARD, DAY, lag(DAY) OVER (PARTITION BY CARD ORDER BY DAY) AS PREV FROM (SELECT DISTINCT CARD, DAY FROM used WHERE NOT HOME)
), starts AS (
  SELECT CARD, DAY FROM away a WHERE PREV IS NULL OR DAY - PREV > 7
    OR EXISTS (FROM used u WHERE u.HOME AND u.CARD = a.CARD AND u.DAY > a.PREV AND u.DAY < a.DAY)
)
SELECT CARD AS CUST_CC_NO, FIRST_DAY, max(DAY) AS LAST_DAY, list_sort(list(DISTINCT STATE)) AS STATES, count(*) AS TRANSACTION_COUNT,
       CAST(sum(TRANSACTION_VALUE) AS DECIMAL(20, 2)) AS TOTAL_VALUE
FROM (SELECT u.*, (SELECT max(s.DAY) FROM starts s WHERE s.CARD = u.CARD AND s.DAY <= u.DAY) AS FIRST_DAY FROM used u WHERE NOT HOME)
GROUP BY 1, 2
