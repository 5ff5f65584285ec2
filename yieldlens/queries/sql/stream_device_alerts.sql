-- The feed's streaks of three or more failures of a device.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER device - row_number() OVER (PARTITION BY device_id, result ORDER BY ts, message_id) AS streak,
        lead(message_id) OVER device IS NULL AS is_last
    FROM clean_feed
    WHERE device_id IS NOT NULL
    WINDOW device AS (PARTITION BY device_id ORDER BY ts, message_id)
)
SELECT
    device_id,
    first(message_id ORDER BY ts, message_id) AS first_message_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS failures,
    bool_or(is_last) AS is_open
FROM numbered
WHERE result = 'FAIL'
GROUP BY device_id, streak
HAVING failures >= 3
