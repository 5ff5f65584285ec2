-- Each reading's correlation with failure.
SELECT * EXCLUDE (test_name) FROM correlation_statistics WHERE test_name IS NULL
