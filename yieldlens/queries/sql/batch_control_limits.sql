-- Each batch's three-sigma limits under a random-effects model.
WITH batches AS (
    SELECT *, failures / total AS rate, sum(failures) OVER () / sum(total) OVER () AS p FROM failure_by_batch
), spreads AS (
    SELECT
        *,
        sum(total * (rate - p) ^ 2) OVER () - (count(*) OVER () - 1) * p * (1 - p) AS excess,
        nullif(sum(total) OVER () - sum(total ^ 2) OVER () / sum(total) OVER (), 0) AS weight,
        3 * sqrt(p * (1 - p) / total + greatest(excess / weight, 0)) AS margin
    FROM batches
)
SELECT
    batch_id,
    total,
    failures,
    rate * 100 AS failure_pct,
    greatest(p - margin, 0) * 100 AS lower_pct,
    least(p + margin, 1) * 100 AS upper_pct,
    abs(rate - p) > margin AS is_out_of_control
FROM spreads
