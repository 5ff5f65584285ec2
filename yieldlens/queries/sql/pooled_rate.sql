-- The unrounded failure percentage of the whole log.
SELECT count(*) FILTER (result = 'FAIL') / nullif(count(*), 0) * 100 AS pooled_pct FROM clean_logs
