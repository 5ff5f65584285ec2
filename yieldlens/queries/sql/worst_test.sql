-- The test with the highest failure rate.
SELECT * FROM failure_by_test ORDER BY failure_rate_pct DESC, test_name LIMIT 1
