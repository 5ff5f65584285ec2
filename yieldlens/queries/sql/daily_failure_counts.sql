-- The failures of every date from the first failure to the last.
WITH calendar AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM extract_failures
)
SELECT date, count(ts) AS daily_failures
FROM calendar
LEFT JOIN extract_failures ON ts::DATE = date
GROUP BY date
