-- The product's failure rate per test and result of the last check.
WITH runs AS (
    SELECT *, device_id IS NOT NULL AND count(DISTINCT batch_id) OVER (PARTITION BY device_id) >= 5 AS is_check
    FROM clean_logs
), checks AS (
    SELECT test_name, ts, max(result) AS check_result FROM runs WHERE is_check GROUP BY test_name, ts
)
SELECT
    run.test_name,
    if(run.ts <= checks.ts + INTERVAL 24 HOUR, check_result, 'NONE') AS last_check,
    count(*) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    round_even(failures / total * 100 * 100, 0) / 100 AS failure_rate_pct
FROM runs AS run
ASOF LEFT JOIN checks ON checks.test_name = run.test_name AND checks.ts <= run.ts
WHERE NOT is_check AND run.test_name IS NOT NULL
GROUP BY run.test_name, last_check
