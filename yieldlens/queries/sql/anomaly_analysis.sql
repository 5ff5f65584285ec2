-- Everything that the three detectors flag.
SELECT 'batch' AS kind, batch_id AS subject, total, failures, z_score, NULL::DOUBLE AS upper_bound
FROM anomalous_batches
WHERE is_anomaly
UNION ALL
SELECT 'device', device_id, total, failures, z_score, NULL FROM outlier_devices WHERE is_outlier
UNION ALL
SELECT 'day', date::VARCHAR, NULL, daily_failures, NULL, upper_bound
FROM error_spikes
WHERE window_days = 14 AND is_spike
