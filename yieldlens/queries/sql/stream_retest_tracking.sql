-- The feed's failures with their retests.
WITH runs AS (
    SELECT *, lead(message_id) OVER (PARTITION BY device_id, test_name ORDER BY ts, message_id) AS next_id
    FROM clean_feed
    WHERE device_id IS NOT NULL AND test_name IS NOT NULL
)
SELECT
    failure.message_id,
    failure.device_id,
    failure.test_name,
    failure.ts,
    retest.message_id AS retest_message_id,
    retest.result AS retest_result,
    epoch(retest.ts - failure.ts)::BIGINT AS wait_seconds
FROM runs AS failure
LEFT JOIN runs AS retest ON retest.message_id = failure.next_id AND retest.ts <= failure.ts + INTERVAL 24 HOUR
WHERE failure.result = 'FAIL'
