-- The stored daily failure rate with its rolling means.
SELECT * FROM rolling_failure_rate
