-- Every record of the accepted files, to be typed and given its reason for rejection.
SELECT * FROM file_records
