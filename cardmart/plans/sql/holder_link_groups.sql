-- uses: ch
WITH RECURSIVE k AS (
  SELECT SSN, 'card:' || CREDIT_CARD_NO AS key FROM ch WHERE CREDIT_CARD_NO IS NOT NULL
  UNION
  SELECT SSN, 'mail:' || lower(regexp_replace(CUST_EMAIL, '^\s+|\s+$', '', 'g')) FROM ch WHERE CUST_EMAIL IS NOT NULL
), e AS (
  SELECT a.SSN AS a, b.SSN AS b FROM k a JOIN k b ON a.key = b.key
), reach(SSN, r) AS (
  SELECT SSN, SSN FROM ch
  UNION
  SELECT reach.SSN, e.b FROM reach JOIN e ON reach.r = e.a
), g AS (SELECT SSN, min(r) AS GROUP_ID FROM reach GROUP BY SSN)
SELECT SSN, GROUP_ID, count(*) OVER (PARTITION BY GROUP_ID) AS GROUP_SIZE FROM g
