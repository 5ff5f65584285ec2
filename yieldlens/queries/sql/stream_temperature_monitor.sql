-- The feed's temperatures and failures per hour.
SELECT
    date_trunc('hour', ts) AS hour_start,
    count(*) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    count(*) FILTER (temperature > 80) AS hot_runs,
    count(*) FILTER (temperature > 80 AND result = 'FAIL') AS hot_failures,
    avg(temperature) AS avg_temperature,
    max(temperature) AS max_temperature,
    hot_runs > total / 2 AS is_hot
FROM clean_feed
GROUP BY hour_start
