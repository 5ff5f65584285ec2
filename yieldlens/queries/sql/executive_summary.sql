-- The headline numbers of the log.
SELECT
    count(*) AS records,
    count(DISTINCT device_id) AS devices,
    count(*) FILTER (result = 'FAIL') AS failures,
    if(records = 0, 0, round_even(failures / records * 100 * 100, 0) / 100) AS failure_rate_pct,
    min(ts)::DATE AS first_date,
    max(ts)::DATE AS last_date,
    count(DISTINCT test_name) AS tests,
    count(DISTINCT batch_id) AS batches
FROM clean_logs
