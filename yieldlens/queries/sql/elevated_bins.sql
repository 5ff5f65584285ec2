-- The temperature ranges above 1.5 times the pooled rate.
SELECT bin_label, total, failures, failure_rate_pct, (SELECT pooled_pct FROM pooled_rate) AS pooled_pct
FROM failure_by_condition
WHERE feature = 'temperature' AND failure_rate_pct > 1.5 * pooled_pct + 1e-12
