-- Every archive record, to be typed and given its reason for rejection.
SELECT * FROM test_logs
