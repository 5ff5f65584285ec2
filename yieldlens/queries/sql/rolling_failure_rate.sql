-- The daily failure rate with its rolling means.
SELECT
    *,
    round_even(avg((failure_rate_pct * 100)::BIGINT) OVER week, 0) / 100 AS rolling_7d_pct,
    round_even(avg((failure_rate_pct * 100)::BIGINT) OVER fortnight, 0) / 100 AS rolling_14d_pct
FROM daily_failure_rate
WINDOW week AS (ORDER BY date ROWS 6 PRECEDING), fortnight AS (ORDER BY date ROWS 13 PRECEDING)
