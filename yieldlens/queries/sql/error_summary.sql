-- The failures per code and test. Readings are summed as whole billionths.
SELECT
    error_code,
    test_name,
    failure_category,
    count(*) AS count,
    round_even(sum((temperature * 1e9)::BIGINT) / (count(*) * 1e8), 0) / 10 AS avg_temperature,
    round_even(sum((voltage * 1e9)::BIGINT) / (count(*) * 1e6), 0) / 1000 AS avg_voltage,
    round_even(sum((execution_time * 1e9)::BIGINT) / (count(*) * 1e8), 0) / 10 AS avg_execution_time
FROM error_analysis
WHERE test_name IS NOT NULL
GROUP BY error_code, test_name, failure_category
