-- Each batch's failure rate against its predecessor's.
SELECT
    *,
    lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id,
    round(failure_rate_pct - lag(failure_rate_pct) OVER (ORDER BY batch_id), 2) AS change_pct
FROM failure_by_batch
