-- The pauses of over six hours between consecutive records.
SELECT lag(ts) OVER (ORDER BY ts) AS last_before, ts AS first_after, epoch(ts - last_before) / 3600 AS hours
FROM clean_logs
QUALIFY hours > 6
