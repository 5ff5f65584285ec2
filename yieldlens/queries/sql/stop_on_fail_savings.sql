-- What stopping at a device's first failure in a batch would save and miss, per test.
WITH marked AS (
    SELECT *, coalesce(ts > min(ts) FILTER (result = 'FAIL') OVER (PARTITION BY batch_id, device_id), false) AS skipped
    FROM (SELECT DISTINCT * FROM clean_logs)
    WHERE batch_id IS NOT NULL AND device_id IS NOT NULL AND test_name IS NOT NULL
)
SELECT
    test_name,
    count(*) AS runs,
    count(*) FILTER (skipped) AS skipped_runs,
    sum(execution_time) AS total_time,
    coalesce(sum(execution_time) FILTER (skipped), 0) AS saved_time,
    saved_time / nullif(total_time, 0) * 100 AS saved_pct,
    count(DISTINCT (batch_id, device_id)) FILTER (result = 'FAIL')
        - count(DISTINCT (batch_id, device_id)) FILTER (result = 'FAIL' AND NOT skipped) AS unseen_devices
FROM marked
GROUP BY test_name
