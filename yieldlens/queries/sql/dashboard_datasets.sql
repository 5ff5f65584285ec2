-- The plotted values of the ten charts.
SELECT 1 AS chart, test_name AS series, batch_id AS label, failure_pct AS value FROM failure_matrix
UNION ALL SELECT 2, 'count', label, count FROM top_errors
UNION ALL SELECT 3, 'share_pct', failure_category, share_pct FROM category_summary
UNION ALL SELECT 4, 'failure_rate_pct', label, failure_rate_pct FROM pattern_analysis WHERE dimension = 'temperature'
UNION ALL SELECT 5, 'failure_rate_pct', label, failure_rate_pct FROM pattern_analysis WHERE dimension = 'voltage'
UNION ALL SELECT 6, series, label, value
    FROM rate_vs_group_mean UNPIVOT INCLUDE NULLS (value FOR series IN (failure_rate_pct, group_mean_pct))
    WHERE dimension = 'batch_id'
UNION ALL SELECT 7, series, date::VARCHAR, value
    FROM trend_analysis
    UNPIVOT INCLUDE NULLS (value FOR series IN (failure_rate_pct, rolling_7d_pct, rolling_14d_pct))
UNION ALL SELECT 8, series, date::VARCHAR, value
    FROM error_spikes UNPIVOT INCLUDE NULLS (value FOR series IN (daily_failures, moving_avg, upper_bound))
    WHERE window_days = 7
UNION ALL SELECT 9, 'correlation', feature, correlation FROM feature_correlations
UNION ALL SELECT 10, series, test_name, value
    FROM rate_distribution UNPIVOT INCLUDE NULLS (value FOR series IN (q1, median, q3, whisker_lo, whisker_hi))
