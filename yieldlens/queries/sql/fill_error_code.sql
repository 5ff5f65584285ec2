-- The raw records with the empty code in place of a missing one.
SELECT * REPLACE (
    if(error_code NOT IN (SELECT unnest(tokens) FROM missing_tokens), error_code, '') AS error_code
)
FROM test_logs
