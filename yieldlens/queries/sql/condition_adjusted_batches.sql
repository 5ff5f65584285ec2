-- The z-score of each batch's observed over expected failures.
WITH rated AS (
    SELECT *, avg((result = 'FAIL')::INT) OVER (PARTITION BY test_name, temperature_bin, voltage_bin) AS rate
    FROM bin_readings
), batches AS (
    SELECT
        batch_id,
        count(*) AS total,
        count(*) FILTER (result = 'FAIL') AS failures,
        fsum(rate) AS expected_failures,
        failures / nullif(expected_failures, 0) AS failure_ratio
    FROM rated
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
), scored AS (
    SELECT
        *,
        CASE WHEN min(failure_ratio) OVER () < max(failure_ratio) OVER ()
            THEN (failure_ratio - avg(failure_ratio) OVER ()) / stddev_samp(failure_ratio) OVER ()
        END AS z
    FROM batches
)
SELECT * EXCLUDE (z), round_even(z * 1000, 0) / 1000 AS z_score, coalesce(abs(z) > 2.5, false) AS is_anomaly
FROM scored
