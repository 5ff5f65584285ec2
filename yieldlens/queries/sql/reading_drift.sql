-- Each test's weekly mean readings against its usual level.
WITH usual AS (
    SELECT test_name, feature, avg(value) AS mean, if(min(value) < max(value), stddev_samp(value), NULL) AS spread
    FROM clean_readings
    GROUP BY test_name, feature
), weeks AS (
    SELECT
        test_name, feature, isoyear(ts)::INT AS year, week(ts)::INT AS week, count(*) AS n, avg(value) AS mean_value
    FROM clean_readings
    GROUP BY ALL
)
SELECT
    weeks.*,
    round_even((mean_value - mean) / spread * 1000, 0) / 1000 AS shift,
    coalesce(n >= 10 AND abs((mean_value - mean) / spread) > 0.25, false) AS is_drift
FROM weeks
JOIN usual USING (test_name, feature)
