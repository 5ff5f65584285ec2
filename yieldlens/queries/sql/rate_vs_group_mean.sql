-- The batches and temperature ranges against twice the mean of their peers.
SELECT
    dimension,
    label,
    failure_rate_pct,
    avg(failure_rate_pct) OVER (PARTITION BY dimension) AS group_mean_pct,
    coalesce(failure_rate_pct > 2 * group_mean_pct + 1e-12, false) AS is_flagged
FROM pattern_analysis
WHERE dimension IN ('batch_id', 'temperature')
