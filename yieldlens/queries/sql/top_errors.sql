-- The fifteen most frequent pairs of code and test.
SELECT
    row_number() OVER (ORDER BY count DESC, error_code, test_name)::INT AS place,
    error_code || ' (' || test_name || ')' AS label,
    * EXCLUDE (avg_execution_time)
FROM error_summary
QUALIFY place <= 15
