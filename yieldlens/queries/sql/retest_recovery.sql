-- How the devices that fail a test at first fare afterwards.
WITH devices AS (
    SELECT
        test_name,
        first(result ORDER BY ts, result) = 'FAIL' AS failed_first,
        count(*) AS runs,
        epoch(min(ts) FILTER (result = 'PASS') - min(ts)) AS seconds_to_pass
    FROM (SELECT DISTINCT device_id, test_name, ts, result FROM clean_logs)
    WHERE device_id IS NOT NULL AND test_name IS NOT NULL
    GROUP BY device_id, test_name
)
SELECT
    test_name,
    count(*) AS devices,
    count(*) FILTER (failed_first) AS first_failed,
    count(*) FILTER (failed_first AND runs > 1) AS retested,
    count(seconds_to_pass) FILTER (failed_first) AS recovered,
    recovered / nullif(retested, 0) * 100 AS recovery_pct,
    avg(seconds_to_pass) FILTER (failed_first) AS avg_seconds_to_pass
FROM devices
GROUP BY test_name
