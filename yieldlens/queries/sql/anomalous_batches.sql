-- The z-score of each batch's failure rate.
WITH scored AS (
    SELECT
        *,
        failures / total AS failure_rate,
        CASE WHEN min(failure_rate) OVER () < max(failure_rate) OVER ()
            THEN (failure_rate - avg(failure_rate) OVER ()) / stddev_samp(failure_rate) OVER ()
        END AS z
    FROM failure_by_batch
)
SELECT
    batch_id,
    total,
    failures,
    failure_rate,
    failure_rate_pct,
    round_even(z * 1000, 0) / 1000 AS z_score,
    coalesce(abs(z) > 2.5, false) AS is_anomaly
FROM scored
