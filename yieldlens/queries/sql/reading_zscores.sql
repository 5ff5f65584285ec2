-- The z-score of each run's temperature.
WITH scored AS (
    SELECT
        ts,
        device_id,
        batch_id,
        test_name,
        temperature,
        CASE WHEN min(temperature) OVER () < max(temperature) OVER ()
            THEN (temperature - avg(temperature) OVER ()) / stddev_samp(temperature) OVER ()
        END AS z
    FROM clean_logs
)
SELECT * EXCLUDE (z), round_even(z * 1000, 0) / 1000 AS z_score, coalesce(abs(z) > 2.5, false) AS is_anomaly
FROM scored
