-- The records that each repeated delivery kept, added and removed.
WITH revisions AS (
    SELECT
        file_id,
        file_name,
        lag(file_id) OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS previous_file_id
    FROM log_files
    JOIN accepted_files USING (file_id)
    QUALIFY previous_file_id IS NOT NULL
), common AS (
    SELECT * FROM read_logs
    INTERSECT ALL
    SELECT record.* REPLACE (revisions.file_id AS file_id)
    FROM read_logs AS record
    JOIN revisions ON record.file_id = previous_file_id
), counted AS (
    SELECT *, (SELECT count(*) FROM common WHERE file_id = revision.file_id) AS kept FROM revisions AS revision
)
SELECT
    *,
    (SELECT count(*) FROM read_logs WHERE file_id = revision.file_id) - kept AS added,
    (SELECT count(*) FROM read_logs WHERE file_id = revision.previous_file_id) - kept AS removed
FROM counted AS revision
