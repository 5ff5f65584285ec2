-- The raw records whose readings are all valid.
SELECT * FROM coerce_numeric
WHERE voltage BETWEEN 0.5 AND 2 AND temperature BETWEEN -40 AND 150
    AND frequency BETWEEN 0.5 AND 5 AND execution_time BETWEEN 0 AND 10000
