-- The records of the accepted deliveries, as text.
SELECT * EXCLUDE (header, fields) FROM file_records
