-- Each batch's device yield before and after retests.
WITH tests AS (
    SELECT
        batch_id,
        device_id,
        first(result ORDER BY ts, result) AS first_result,
        last(result ORDER BY ts, result) AS last_result
    FROM clean_logs
    WHERE batch_id IS NOT NULL AND device_id IS NOT NULL AND test_name IS NOT NULL
    GROUP BY batch_id, device_id, test_name
)
SELECT
    batch_id,
    count(DISTINCT device_id) AS devices,
    devices - count(DISTINCT device_id) FILTER (first_result = 'FAIL') AS first_pass_devices,
    devices - count(DISTINCT device_id) FILTER (last_result = 'FAIL') AS final_pass_devices,
    first_pass_devices / devices * 100 AS first_pass_yield_pct,
    final_pass_devices / devices * 100 AS final_yield_pct
FROM tests
GROUP BY batch_id
