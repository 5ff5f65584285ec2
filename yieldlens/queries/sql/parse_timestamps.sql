-- The raw records that have a real time, parsed.
SELECT * REPLACE (try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts)
FROM test_logs
WHERE strftime(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = ts AND ts >= '0001'
