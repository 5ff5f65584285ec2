-- How the devices that ran both tests of a pair fared.
SELECT
    a.test_name AS test_a,
    b.test_name AS test_b,
    count(*) AS devices,
    count(*) FILTER (a.failures > 0) AS failed_a,
    count(*) FILTER (b.failures > 0) AS failed_b,
    count(*) FILTER (a.failures > 0 AND b.failures > 0) AS failed_both,
    failed_both * devices / nullif(failed_a * failed_b, 0) AS lift
FROM device_test_rates AS a
JOIN device_test_rates AS b ON a.device_id = b.device_id AND a.test_name < b.test_name
GROUP BY test_a, test_b
