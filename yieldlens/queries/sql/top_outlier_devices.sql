-- The ten worst outlier devices.
SELECT
    row_number() OVER (ORDER BY failure_rate DESC, device_id)::INT AS place,
    * EXCLUDE (is_outlier),
    count(*) OVER () AS outlier_count
FROM outlier_devices
WHERE is_outlier
QUALIFY place <= 10
