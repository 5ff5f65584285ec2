-- The readings worth monitoring.
SELECT feature, correlation, significant, strength, coalesce(correlation > 0, false) AS is_positive
FROM feature_correlations
WHERE strength <> 'Weak' OR feature = 'temperature'
