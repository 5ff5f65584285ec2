-- The observed and expected failures of flagged batches per test and category.
WITH runs AS (
    SELECT batch_id, is_anomaly, test_name, count(*) AS total
    FROM clean_logs
    JOIN anomalous_batches USING (batch_id)
    GROUP BY ALL
), causes AS (
    SELECT batch_id, is_anomaly, test_name, failure_category, count(*) AS failures
    FROM error_analysis
    JOIN anomalous_batches USING (batch_id)
    GROUP BY ALL
), baselines AS (
    SELECT test_name, failure_category, sum(failures) / any_value(total) AS baseline
    FROM causes
    JOIN (SELECT test_name, sum(total) AS total FROM runs WHERE NOT is_anomaly GROUP BY ALL) USING (test_name)
    WHERE NOT is_anomaly
    GROUP BY ALL
)
SELECT
    batch_id,
    test_name,
    failure_category,
    total,
    failures,
    total * coalesce(baseline, 0) AS expected_failures,
    row_number() OVER (
        PARTITION BY batch_id ORDER BY round(failures - expected_failures, 9) DESC, test_name, failure_category
    )::INT AS place
FROM causes
JOIN runs USING (batch_id, is_anomaly, test_name)
LEFT JOIN baselines USING (test_name, failure_category)
WHERE is_anomaly
