-- The batches against twice the pooled rate.
SELECT *, failure_rate_pct > 2 * pooled_pct + 1e-12 AS is_flagged
FROM (SELECT *, (SELECT pooled_pct FROM pooled_rate) AS pooled_pct FROM failure_by_batch)
