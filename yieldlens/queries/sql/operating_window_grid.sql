-- The failure rate per test, temperature range and voltage range.
WITH cells AS (
    SELECT
        test_name,
        temperature_bin,
        voltage_bin,
        count(*) AS total,
        count(*) FILTER (result = 'FAIL') AS failures,
        round_even(failures / total * 100 * 100, 0) / 100 AS failure_rate_pct
    FROM bin_readings
    WHERE temperature_bin IS NOT NULL AND voltage_bin IS NOT NULL
    GROUP BY test_name, temperature_bin, voltage_bin
)
SELECT cells.*, cells.failure_rate_pct::DECIMAL(5, 2) * test.total > 150 * test.failures AS is_elevated
FROM cells
JOIN failure_by_test AS test USING (test_name)
