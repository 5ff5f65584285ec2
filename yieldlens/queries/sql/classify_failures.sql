-- The failed runs with their category. The standard taxonomy table equals the built-in one.
SELECT * FROM error_analysis
