-- The daily rate of each test over the archive and the feed.
SELECT
    ts::DATE AS date,
    test_name,
    count(*) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    round_even(failures / total * 100 * 100, 0) / 100 AS failure_rate_pct,
    count(message_id) AS feed_rows
FROM (SELECT * FROM clean_logs UNION ALL BY NAME SELECT * FROM clean_feed)
WHERE test_name IS NOT NULL
GROUP BY date, test_name
