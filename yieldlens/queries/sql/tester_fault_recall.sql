-- The last product runs that have a failed check next to them on their tester.
WITH runs AS (
    SELECT *, device_id IS NOT NULL AND count(DISTINCT batch_id) OVER (PARTITION BY device_id) >= 5 AS is_check
    FROM checked_tester_logs
    WHERE reject_reason IS NULL
), neighboured AS (
    SELECT
        *,
        lag(if(is_check, {'id': run_id, 'failed': result = 'FAIL'}, NULL) IGNORE NULLS) OVER tester AS earlier,
        lead(if(is_check, {'id': run_id, 'failed': result = 'FAIL'}, NULL) IGNORE NULLS) OVER tester AS later,
        row_number() OVER (PARTITION BY device_id, test_name ORDER BY ts DESC, run_id DESC) = 1 AS is_last
    FROM runs
    WINDOW tester AS (PARTITION BY tester_id ORDER BY ts, run_id)
)
SELECT
    device_id, test_name, batch_id, run_id, tester_id, ts, result,
    if(earlier.failed, earlier.id, later.id) AS check_run_id
FROM neighboured
WHERE is_last AND NOT is_check AND (earlier.failed OR later.failed)
    AND device_id IS NOT NULL AND test_name IS NOT NULL AND tester_id IS NOT NULL
