-- The failed runs with their category.
SELECT failure.*, coalesce(failure_category, 'Unknown') AS failure_category
FROM extract_failures AS failure
LEFT JOIN error_taxonomy USING (error_code)
