-- The clean records numbered in time order.
SELECT
    row_number() OVER (
        ORDER BY ts, device_id NULLS FIRST, test_name NULLS FIRST, batch_id NULLS FIRST,
            voltage, temperature, frequency, result, error_code, execution_time
    ) - 1 AS row_no,
    *
FROM clean_logs
