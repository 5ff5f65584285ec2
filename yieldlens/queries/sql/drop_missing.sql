-- The raw records whose readings all parse.
SELECT * FROM coerce_numeric
WHERE voltage IS NOT NULL AND temperature IS NOT NULL AND frequency IS NOT NULL AND execution_time IS NOT NULL
