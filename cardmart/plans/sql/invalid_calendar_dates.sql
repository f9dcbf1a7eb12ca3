-- uses: ct
SELECT TRANSACTION_ID, TIMEID FROM ct
WHERE TIMEID IS NOT NULL AND NOT (regexp_matches(TIMEID, '^[0-9]{8}$') AND substr(TIMEID, 1, 4) <> '0000'
                                  AND try_strptime(TIMEID, '%Y%m%d') IS NOT NULL)
