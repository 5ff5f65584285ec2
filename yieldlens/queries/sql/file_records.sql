-- The records of the accepted deliveries, as text, with all their fields and their header.
WITH records AS (
    SELECT file_id, header, [if(list_contains(tokens, field), NULL, field) FOR field IN fields] AS fields
    FROM (SELECT *, (SELECT tokens FROM missing_tokens) AS tokens FROM csv_records)
    JOIN accepted_files USING (file_id)
    WHERE record_no > 1
)
SELECT
    file_id,
    header,
    fields,
    fields[list_position(header, 'Timestamp')] AS ts,
    fields[list_position(header, 'Device_ID')] AS device_id,
    fields[list_position(header, 'Batch_ID')] AS batch_id,
    fields[list_position(header, 'Test_Name')] AS test_name,
    fields[list_position(header, 'Voltage')] AS voltage,
    fields[list_position(header, 'Temperature')] AS temperature,
    fields[list_position(header, 'Frequency')] AS frequency,
    fields[list_position(header, 'Result')] AS result,
    fields[list_position(header, 'Error_Code')] AS error_code,
    fields[list_position(header, 'Execution_Time')] AS execution_time
FROM records
