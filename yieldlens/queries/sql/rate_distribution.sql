-- Box-plot statistics of the devices' failure percentages per test.
WITH boxes AS (
    SELECT
        test_name,
        quantile_cont(failure_pct, 0.25) AS q1,
        quantile_cont(failure_pct, 0.5) AS median,
        quantile_cont(failure_pct, 0.75) AS q3
    FROM device_test_rates
    GROUP BY test_name
), placed AS (
    SELECT *, failure_pct BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM device_test_rates
    JOIN boxes USING (test_name)
)
SELECT
    test_name,
    count(*) AS n,
    q1,
    median,
    q3,
    least(min(failure_pct) FILTER (inside), q1) AS whisker_lo,
    greatest(max(failure_pct) FILTER (inside), q3) AS whisker_hi,
    count(*) FILTER (NOT inside) AS n_fliers
FROM placed
GROUP BY test_name, q1, median, q3
