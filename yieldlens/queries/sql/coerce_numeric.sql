-- The raw records with parsed readings.
WITH parsed AS (
    SELECT
        *,
        [
            try_cast(regexp_extract(
                text, '(?i)^[\t-\r ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\t-\r ]*$', 1
            ) AS DOUBLE)
            FOR text IN [voltage, temperature, frequency, execution_time]
        ] AS readings
    FROM test_logs
)
SELECT * EXCLUDE (readings) REPLACE (
    readings[1] AS voltage,
    readings[2] AS temperature,
    readings[3] AS frequency,
    readings[4] AS execution_time
)
FROM parsed
