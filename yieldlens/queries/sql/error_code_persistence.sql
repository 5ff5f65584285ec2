-- What follows each error code in the next run of the device and test.
WITH runs AS (
    SELECT *, lead(result) OVER in_order AS next_result, lead(error_code) OVER in_order AS next_code
    FROM (SELECT DISTINCT device_id, test_name, ts, result, error_code FROM clean_logs)
    WHERE device_id IS NOT NULL AND test_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id, test_name ORDER BY ts, result, error_code)
)
SELECT
    error_code,
    count(*) AS failures,
    count(next_result) AS retested,
    count(*) FILTER (next_result = 'FAIL' AND next_code = error_code) AS same_code,
    count(*) FILTER (next_result = 'FAIL' AND next_code <> error_code) AS other_code,
    count(*) FILTER (next_result = 'PASS') AS passed,
    same_code / nullif(retested, 0) * 100 AS persistence_pct
FROM runs
WHERE result = 'FAIL'
GROUP BY error_code
