-- Each reading's correlation with failure within each test.
SELECT * EXCLUDE (p_value) FROM correlation_statistics WHERE test_name IS NOT NULL
