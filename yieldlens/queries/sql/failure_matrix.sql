-- The failure percentage of every test in every batch.
WITH runs AS (
    SELECT * FROM clean_logs WHERE test_name IS NOT NULL AND batch_id IS NOT NULL
), pairs AS (
    SELECT unnest((SELECT list(DISTINCT test_name) FROM runs)) AS test_name, batch_id
    FROM (SELECT DISTINCT batch_id FROM runs)
)
SELECT
    test_name,
    batch_id,
    count(result) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    failures / nullif(total, 0) * 100 AS failure_pct
FROM pairs
LEFT JOIN runs USING (test_name, batch_id)
GROUP BY test_name, batch_id
