-- The daily failures against the bound of the seven days before.
WITH moving AS (
    SELECT
        7 AS window_days,
        *,
        if(count(*) OVER week_before >= 2, avg(daily_failures) OVER week_before, NULL) AS mean,
        mean + 2.5 * stddev_samp(daily_failures) OVER week_before AS bound
    FROM daily_failure_counts
    WINDOW week_before AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    * EXCLUDE (mean, bound),
    round_even(mean * 10, 0) / 10 AS moving_avg,
    round_even(round(bound * 10, 9), 0) / 10 AS upper_bound,
    coalesce(daily_failures > round(bound, 9), false) AS is_spike
FROM moving
