-- The deliveries and their records per day of arrival.
WITH failed AS (
    SELECT file_id, count(*) AS failures
    FROM checked_files
    WHERE reject_reason IS NULL AND result = 'FAIL'
    GROUP BY file_id
)
SELECT
    received_at::DATE AS received_date,
    count(*) AS files,
    count(*) FILTER (NOT accepted) AS refused_files,
    sum(rows_read)::BIGINT AS rows_read,
    sum(rows_removed)::BIGINT AS rows_removed,
    sum(rows_remaining)::BIGINT AS rows_remaining,
    coalesce(sum(failures), 0)::BIGINT AS failures
FROM log_files
JOIN process_log_files USING (file_id)
LEFT JOIN failed USING (file_id)
GROUP BY received_date
