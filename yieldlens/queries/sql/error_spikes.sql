-- The daily failures against their moving bounds.
WITH moving AS (
    SELECT
        *,
        avg(daily_failures) OVER recent AS mean,
        mean + 2.5 * coalesce(stddev_samp(daily_failures) OVER recent, 0) AS bound
    FROM (SELECT unnest([7, 14]) AS window_days, * FROM daily_failure_counts)
    WINDOW recent AS (PARTITION BY window_days ORDER BY date ROWS window_days - 1 PRECEDING)
)
SELECT
    * EXCLUDE (mean, bound),
    round_even(mean * 10, 0) / 10 AS moving_avg,
    round_even(round(bound * 10, 9), 0) / 10 AS upper_bound,
    daily_failures > round(bound, 9) AS is_spike
FROM moving
