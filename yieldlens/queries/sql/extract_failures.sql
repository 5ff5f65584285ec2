-- The failed runs.
SELECT * FROM clean_logs WHERE result = 'FAIL'
