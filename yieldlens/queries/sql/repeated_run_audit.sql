-- The runs that were logged more than once.
SELECT
    device_id,
    test_name,
    ts,
    count(*) AS copies,
    count(DISTINCT record) AS versions,
    count(*) FILTER (result = 'FAIL') AS failures,
    count(DISTINCT result) = 2 AS is_conflict
FROM clean_logs AS record
WHERE device_id IS NOT NULL AND test_name IS NOT NULL
GROUP BY device_id, test_name, ts
HAVING copies >= 2
