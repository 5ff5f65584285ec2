-- The failure percentage per device and test.
SELECT
    device_id,
    test_name,
    count(*) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    failures / total * 100 AS failure_pct
FROM clean_logs
WHERE device_id IS NOT NULL AND test_name IS NOT NULL
GROUP BY device_id, test_name
