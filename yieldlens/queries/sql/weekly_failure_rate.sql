-- The failure rate per ISO year and week.
SELECT
    isoyear(ts)::INT AS year,
    week(ts)::INT AS week,
    count(*) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    round_even(failures / total * 100 * 100, 0) / 100 AS failure_rate_pct
FROM clean_logs
GROUP BY year, week
