-- The feed's bursts of three or more failures of a batch.
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY batch_id ORDER BY ts) + INTERVAL 30 MINUTE AS follows_pause
    FROM clean_feed
    WHERE result = 'FAIL' AND batch_id IS NOT NULL
)
SELECT batch_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS failures, max(temperature) AS max_temperature
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY batch_id ORDER BY ts) AS burst FROM marked)
GROUP BY batch_id, burst
HAVING failures >= 3
