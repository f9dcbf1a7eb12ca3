-- levenshtein counts bytes here, so accented letters are replaced by signs of one byte.
WITH RECURSIVE p AS (
  SELECT *, nullif(lower(regexp_replace(FIRST_NAME, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') AS F, nullif(lower(regexp_replace(LAST_NAME, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') AS L,
    nullif(lower(regexp_replace(CUST_ZIP, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') AS Z, nullif(regexp_replace(CUST_PHONE, '[^0-9]', '', 'g'), '') AS T,
    nullif(lower(regexp_replace(CUST_EMAIL, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') AS E
  FROM holder_profiles
), near AS (
  SELECT a.PROFILE_ID AS A, b.PROFILE_ID AS B FROM p a JOIN p b USING (BIRTH_DATE)
  WHERE a.PROFILE_ID != b.PROFILE_ID AND (a.Z = b.Z OR a.T = b.T OR a.E = b.E)
    AND levenshtein(translate(a.F, 'áçéëìñöøüł́ọ', '0123456789#@'), translate(b.F, 'áçéëìñöøüł́ọ', '0123456789#@')) <= 1 AND levenshtein(translate(a.L, 'áçéëìñöøüł́ọ', '0123456789#@'), translate(b.L, 'áçéëìñöøüł́ọ', '0123456789#@')) <= 1
), reach AS (
  SELECT DISTINCT A, A AS B FROM near UNION SELECT reach.A, near.B FROM reach JOIN near ON reach.B = near.A
), groups AS (
  SELECT B AS PROFILE_ID, min(A) AS GROUP_ID FROM reach GROUP BY 1
), m AS (SELECT * FROM p JOIN groups USING (PROFILE_ID)),
v AS (
  SELECT GROUP_ID, PROFILE_ID, UPDATED_AT, unnest([
    {'i': 1, 'raw': FIRST_NAME, 'cmp': F}, {'i': 2, 'raw': LAST_NAME, 'cmp': L}, {'i': 3, 'raw': BIRTH_DATE::VARCHAR, 'cmp': BIRTH_DATE::VARCHAR},
    {'i': 4, 'raw': CUST_ZIP, 'cmp': Z}, {'i': 5, 'raw': CUST_PHONE, 'cmp': T}, {'i': 6, 'raw': CUST_EMAIL, 'cmp': E}]) AS c FROM m
), chosen AS (
  SELECT GROUP_ID, c.i AS I, first(c.raw ORDER BY UPDATED_AT DESC NULLS LAST, PROFILE_ID DESC) AS RAW,
    first(PROFILE_ID ORDER BY UPDATED_AT DESC NULLS LAST, PROFILE_ID DESC) AS ID,
    CASE WHEN count(DISTINCT c.cmp) = 1 THEN 'agreed' ELSE 'latest' END AS WHY
  FROM v WHERE c.cmp IS NOT NULL GROUP BY 1, 2
)
SELECT GROUP_ID, (SELECT list(PROFILE_ID ORDER BY PROFILE_ID) FROM groups g WHERE g.GROUP_ID = o.GROUP_ID) AS PROFILE_IDS,
  max(RAW) FILTER (I = 1) AS FIRST_NAME, max(RAW) FILTER (I = 2) AS LAST_NAME, CAST(max(RAW) FILTER (I = 3) AS DATE) AS BIRTH_DATE,
  max(RAW) FILTER (I = 4) AS CUST_ZIP, max(RAW) FILTER (I = 5) AS CUST_PHONE, max(RAW) FILTER (I = 6) AS CUST_EMAIL,
  [max(ID) FILTER (I = 1), max(ID) FILTER (I = 2), max(ID) FILTER (I = 3), max(ID) FILTER (I = 4), max(ID) FILTER (I = 5), max(ID) FILTER (I = 6)] AS CHOSEN_FROM,
  [max(WHY) FILTER (I = 1), max(WHY) FILTER (I = 2), max(WHY) FILTER (I = 3), max(WHY) FILTER (I = 4), max(WHY) FILTER (I = 5), max(WHY) FILTER (I = 6)] AS REASONS
FROM chosen o GROUP BY GROUP_ID
