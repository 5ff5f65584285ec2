-- Failures and batches per value of each extra column of the delivered files.
WITH entries AS (
    SELECT batch_id, result, column_name, coalesce(fields[list_position(header, column_name)], '') AS value
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM checked_files WHERE reject_reason IS NULL)
    WHERE column_name NOT IN (
        '', 'Timestamp', 'Device_ID', 'Batch_ID', 'Test_Name', 'Voltage',
        'Temperature', 'Frequency', 'Result', 'Error_Code', 'Execution_Time'
    )
), counts AS (
    SELECT
        column_name,
        value,
        batch_id,
        count(*) AS runs,
        count(*) FILTER (result = 'FAIL') AS failed,
        if(batch_id IS NULL, NULL, failed / runs) AS rate
    FROM entries
    GROUP BY column_name, value, batch_id
), scored AS (
    SELECT *, CASE WHEN min(rate) OVER peers < max(rate) OVER peers
        THEN (rate - avg(rate) OVER peers) / stddev_samp(rate) OVER peers END AS z
    FROM counts
    WINDOW peers AS (PARTITION BY column_name, value)
)
SELECT
    column_name,
    value,
    sum(runs)::BIGINT AS total,
    sum(failed)::BIGINT AS failures,
    round_even(failures / total * 100 * 100, 0) / 100 AS failure_rate_pct,
    count(batch_id) AS batches,
    count(*) FILTER (abs(z) > 2.5) AS flagged_batches
FROM scored
GROUP BY column_name, value
