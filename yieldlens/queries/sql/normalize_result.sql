-- The raw records that have a verdict, tidied.
SELECT *
FROM (
    SELECT * REPLACE (
        upper(regexp_replace(result, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS result
    )
    FROM test_logs
)
WHERE result IN ('PASS', 'FAIL')
