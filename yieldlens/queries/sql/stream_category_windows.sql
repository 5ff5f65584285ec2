-- The feed's failures per category and sliding day.
SELECT
    time_bucket(INTERVAL 6 HOUR, ts) - to_hours(hours_back) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    failure_category,
    count(*) AS failures,
    avg(temperature) AS avg_temperature,
    avg(voltage) AS avg_voltage
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM stream_clean_logs WHERE result = 'FAIL')
GROUP BY window_start, failure_category
