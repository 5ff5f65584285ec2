-- The temperature that best separates each test's low failure rate from its high one.
WITH candidates AS (
    SELECT DISTINCT
        test_name,
        temperature AS threshold,
        count(*) OVER cool AS cool_total,
        count(*) FILTER (result = 'FAIL') OVER cool AS cool_failures,
        count(*) OVER test - cool_total AS hot_total,
        count(*) FILTER (result = 'FAIL') OVER test - cool_failures AS hot_failures
    FROM clean_logs
    WHERE test_name IS NOT NULL
    WINDOW test AS (PARTITION BY test_name), cool AS (PARTITION BY test_name ORDER BY temperature)
)
SELECT DISTINCT ON (test_name) *
FROM candidates
WHERE cool_total >= 10 AND hot_total >= 10 AND hot_failures / hot_total > cool_failures / cool_total
ORDER BY round(cool_total * hot_total * (hot_failures / hot_total - cool_failures / cool_total) ^ 2, 8) DESC, threshold
