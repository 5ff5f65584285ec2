-- The days on which a code exceeds the bound of its previous week.
WITH series AS (
    SELECT code.error_code, date, code.failure_category, count(ts) AS daily_failures
    FROM (
        SELECT *, unnest((SELECT list(date) FROM daily_failure_counts)) AS date
        FROM (SELECT DISTINCT error_code, failure_category FROM error_analysis)
    ) AS code
    LEFT JOIN extract_failures AS failure ON failure.error_code = code.error_code AND ts::DATE = date
    GROUP BY code.error_code, date, code.failure_category
)
SELECT
    *,
    avg(daily_failures) OVER baseline AS baseline_avg,
    baseline_avg + 2.5 * stddev_samp(daily_failures) OVER baseline AS upper_bound
FROM series
WINDOW baseline AS (PARTITION BY error_code ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY daily_failures >= 3 AND daily_failures > round(upper_bound, 9)
