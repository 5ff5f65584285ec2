-- The readings of passing runs beyond the fences of their batch and test.
WITH boxes AS (
    SELECT batch_id, test_name, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM clean_readings
    WHERE result = 'PASS'
    GROUP BY batch_id, test_name, feature
    HAVING count(*) >= 20
)
SELECT ts, device_id, batch_id, test_name, feature, value AS reading, q1, q3
FROM clean_readings
JOIN boxes USING (batch_id, test_name, feature)
WHERE result = 'PASS' AND value NOT BETWEEN q1 - 3 * (q3 - q1) - 1e-9 AND q3 + 3 * (q3 - q1) + 1e-9
