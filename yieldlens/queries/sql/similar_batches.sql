-- The five batches whose failure profile is closest to each anomalous batch's, from all pairs.
WITH cells AS (
    SELECT batch_id, test_name, error_code, count(*) AS n
    FROM clean_logs
    WHERE result = 'FAIL' AND batch_id IS NOT NULL AND test_name IS NOT NULL
    GROUP BY ALL
), profiles AS (
    SELECT batch_id, sum(n * n)::DOUBLE AS squares FROM cells GROUP BY batch_id HAVING sum(n) >= 10
), products AS (
    SELECT a.batch_id AS own_id, b.batch_id AS other_id, sum(a.n * b.n)::DOUBLE AS product
    FROM cells AS a JOIN cells AS b USING (test_name, error_code)
    GROUP BY ALL
), pairs AS (
    SELECT own.batch_id, other.batch_id AS similar_batch_id,
        coalesce(product, 0) / sqrt(own.squares * other.squares) AS similarity
    FROM profiles AS own
    JOIN profiles AS other ON own.batch_id <> other.batch_id
    LEFT JOIN products ON own_id = own.batch_id AND other_id = other.batch_id
    WHERE own.batch_id IN (SELECT batch_id FROM anomalous_batches WHERE is_anomaly)
)
SELECT
    batch_id,
    (row_number() OVER (PARTITION BY batch_id ORDER BY similarity DESC, similar_batch_id))::INTEGER AS place,
    similar_batch_id,
    similarity
FROM pairs
QUALIFY place <= 5
