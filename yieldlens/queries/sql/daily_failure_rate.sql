-- The failure rate per date.
SELECT
    ts::DATE AS date,
    count(*) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    round_even(failures / total * 100 * 100, 0) / 100 AS failure_rate_pct
FROM clean_logs
GROUP BY date
