-- The clean records of each name's latest accepted delivery.
WITH latest AS (
    SELECT file_name, file_id
    FROM log_files
    JOIN accepted_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT * EXCLUDE (header, fields, logged, reject_reason)
FROM latest
JOIN checked_files USING (file_id)
WHERE reject_reason IS NULL
