-- The number of rows in each section of the report.
SELECT 1 AS section_no, 'executive_summary' AS section, count(*) AS row_count FROM executive_summary
UNION ALL SELECT 2, 'cleaning_report', count(*) FROM cleaning_report
UNION ALL SELECT 3, 'top_errors', count(*) FROM top_errors WHERE place <= 10
UNION ALL SELECT 4, 'category_summary', count(*) FROM category_summary
UNION ALL SELECT 5, 'worst_test', count(*) FROM worst_test
UNION ALL SELECT 6, 'temperature_correlation', count(*) * greatest((SELECT count(*) FROM elevated_bins), 1)
    FROM feature_correlations WHERE feature = 'temperature'
UNION ALL SELECT 7, 'anomalous_batches', count(*) FROM anomalous_batches WHERE is_anomaly
UNION ALL SELECT 8, 'first_spike_days', count(*) FROM first_spike_days
UNION ALL SELECT 9, 'top_outlier_devices', count(*) FROM top_outlier_devices
UNION ALL SELECT 10, 'feature_correlations', count(*) FROM feature_correlations
UNION ALL SELECT 11, 'batch_comparison', count(*) FROM batch_comparison
UNION ALL SELECT 12, 'key_findings', count(*) FROM finding_subjects
