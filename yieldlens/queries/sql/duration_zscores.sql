-- The z-score of each run's duration within its test.
WITH scored AS (
    SELECT
        ts,
        device_id,
        batch_id,
        test_name,
        execution_time,
        CASE WHEN test_name IS NOT NULL AND min(execution_time) OVER test < max(execution_time) OVER test
            THEN (execution_time - avg(execution_time) OVER test) / stddev_samp(execution_time) OVER test
        END AS z
    FROM clean_logs
    WINDOW test AS (PARTITION BY test_name)
)
SELECT * EXCLUDE (z), round_even(z * 1000, 0) / 1000 AS z_score, coalesce(abs(z) > 2.5, false) AS is_anomaly
FROM scored
