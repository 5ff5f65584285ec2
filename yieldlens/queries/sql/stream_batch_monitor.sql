-- The feed's batches against the archive's.
WITH live AS (
    SELECT
        batch_id,
        count(*) AS total,
        count(*) FILTER (result = 'FAIL') AS failures,
        failures / total AS failure_rate
    FROM clean_feed
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
), baseline AS (
    SELECT avg(failure_rate) AS mean, stddev_samp(failure_rate) AS spread
    FROM anomalous_batches
    HAVING count(DISTINCT failure_rate) > 1
)
SELECT
    * EXCLUDE (z),
    round_even(z * 1000, 0) / 1000 AS z_score,
    coalesce(total >= 10 AND abs(z) > 2.5, false) AS is_anomaly
FROM (SELECT *, (failure_rate - (SELECT mean FROM baseline)) / (SELECT spread FROM baseline) AS z FROM live)
