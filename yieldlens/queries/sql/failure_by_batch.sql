-- The failure rate per batch.
SELECT
    batch_id,
    count(*) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    round_even(failures / total * 100 * 100, 0) / 100 AS failure_rate_pct
FROM clean_logs
WHERE batch_id IS NOT NULL
GROUP BY batch_id
