-- The failures per category. Readings are summed as whole billionths.
SELECT
    failure_category,
    count(*) AS count,
    count(DISTINCT error_code) AS unique_error_codes,
    round_even(sum((temperature * 1e9)::BIGINT) / (count(*) * 1e8), 0) / 10 AS avg_temperature,
    round_even(sum((voltage * 1e9)::BIGINT) / (count(*) * 1e6), 0) / 1000 AS avg_voltage,
    round_even(count(*) / sum(count(*)) OVER () * 100 * 10, 0) / 10 AS share_pct
FROM error_analysis
GROUP BY failure_category
