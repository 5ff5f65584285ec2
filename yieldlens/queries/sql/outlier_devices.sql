-- The z-score of each device's failure rate.
WITH devices AS (
    SELECT
        device_id,
        count(*) AS total,
        count(*) FILTER (result = 'FAIL') AS failures,
        failures / total AS failure_rate
    FROM clean_logs
    WHERE device_id IS NOT NULL
    GROUP BY device_id
    HAVING total >= 3
), scored AS (
    SELECT
        *,
        CASE WHEN min(failure_rate) OVER () < max(failure_rate) OVER ()
            THEN (failure_rate - avg(failure_rate) OVER ()) / stddev_samp(failure_rate) OVER ()
        END AS z
    FROM devices
)
SELECT * EXCLUDE (z), round_even(z * 1000, 0) / 1000 AS z_score, coalesce(abs(z) > 3, false) AS is_outlier
FROM scored
