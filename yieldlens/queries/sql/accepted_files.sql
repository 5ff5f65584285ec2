-- The deliveries that can be read, with their header.
SELECT file_id, arg_min(fields, record_no) AS header
FROM csv_records
GROUP BY file_id
HAVING max(len(fields)) = len(header) AND list_has_all(header, [
    'Timestamp', 'Device_ID', 'Batch_ID', 'Test_Name', 'Voltage',
    'Temperature', 'Frequency', 'Result', 'Error_Code', 'Execution_Time'
])
