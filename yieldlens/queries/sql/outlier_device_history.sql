-- The history of each flagged device.
WITH categories AS (
    SELECT device_id, first(failure_category ORDER BY n DESC, failure_category) AS main_category
    FROM (SELECT device_id, failure_category, count(*) AS n FROM error_analysis GROUP BY ALL)
    GROUP BY device_id
)
SELECT
    device_id,
    count(*) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    count(DISTINCT batch_id) AS batches,
    coalesce(string_agg(DISTINCT test_name, ', ' ORDER BY test_name) FILTER (result = 'FAIL'), '') AS failed_tests,
    main_category,
    min(ts) FILTER (result = 'FAIL') AS first_failure,
    max(ts) FILTER (result = 'FAIL') AS last_failure,
    last(result ORDER BY ts, result) AS last_result
FROM clean_logs
LEFT JOIN categories USING (device_id)
WHERE device_id IN (SELECT device_id FROM outlier_devices WHERE is_outlier)
GROUP BY device_id, main_category
