-- What became of each delivery's records.
SELECT
    file_id,
    file_name,
    file_id IN (SELECT file_id FROM accepted_files) AS accepted,
    count(logged) AS rows_read,
    count(*) FILTER (reject_reason = 'missing_values') AS rows_with_missing_values,
    count(*) FILTER (reject_reason = 'out_of_range') AS rows_out_of_range,
    count(*) FILTER (reject_reason = 'bad_timestamp') AS rows_bad_timestamp,
    count(*) FILTER (reject_reason = 'invalid_result') AS rows_invalid_result,
    count(reject_reason) AS rows_removed,
    count(logged) - rows_removed AS rows_remaining
FROM log_files
LEFT JOIN checked_files USING (file_id)
GROUP BY file_id, file_name
