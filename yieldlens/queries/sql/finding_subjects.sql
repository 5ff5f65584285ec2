-- The four findings of the report, without their wording.
SELECT finding_no, topic, subjects IS NOT NULL AS triggered, coalesce(subjects, '') AS subjects
FROM (
    SELECT 1 AS finding_no, 'test' AS topic, any_value(test_name) AS subjects FROM worst_test
    UNION ALL
    SELECT 2, 'temperature', string_agg(bin_label, ', ' ORDER BY bin_index)
    FROM failure_by_condition
    WHERE feature = 'temperature' AND failure_rate_pct > 2 * (SELECT pooled_pct FROM pooled_rate) + 1e-12
    UNION ALL
    SELECT 3, 'batch', string_agg(batch_id, ', ' ORDER BY batch_id) FROM anomalous_batches WHERE is_anomaly
    UNION ALL
    SELECT 4, 'correlation', string_agg(
        feature, ', ' ORDER BY list_position(['temperature', 'voltage', 'frequency', 'execution_time'], feature)
    )
    FROM feature_correlations
    WHERE strength = 'Strong'
)
