-- Each device's latest result in each test over the archive and the feed.
SELECT
    device_id,
    test_name,
    count(*) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    max(ts) AS last_ts,
    last(result ORDER BY ts, result) AS last_result
FROM (SELECT * FROM clean_logs UNION ALL BY NAME SELECT * FROM clean_feed)
WHERE device_id IS NOT NULL AND test_name IS NOT NULL
GROUP BY device_id, test_name
