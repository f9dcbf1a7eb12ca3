-- uses: rd
WITH l AS (
  SELECT DISTINCT TRANSACTION_ID, RECEIVED_AT, TIMEID,
    CAST(date_diff('day', CAST(try_strptime(TIMEID, '%Y%m%d') AS DATE), CAST(timezone('UTC', RECEIVED_AT) AS DATE)) AS INTEGER) AS DAYS_LATE
  FROM rd
  WHERE regexp_matches(TIMEID, '^[0-9]{8}$') AND substr(TIMEID, 1, 4) <> '0000' AND try_strptime(TIMEID, '%Y%m%d') IS NOT NULL
)
SELECT * FROM l WHERE DAYS_LATE > 30
