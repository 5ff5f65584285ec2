-- The failure rate per test.
SELECT
    test_name,
    count(*) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    round_even(failures / total * 100 * 100, 0) / 100 AS failure_rate_pct
FROM clean_logs
WHERE test_name IS NOT NULL
GROUP BY test_name
