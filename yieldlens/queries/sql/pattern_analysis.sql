-- The failure rates along five dimensions.
SELECT feature AS dimension, bin_label AS label, total, failures, failure_rate_pct FROM failure_by_condition
UNION ALL SELECT 'batch_id', * FROM failure_by_batch
UNION ALL SELECT 'test_name', * FROM failure_by_test
