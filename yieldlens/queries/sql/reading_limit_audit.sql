-- The raw values of each test and reading by class.
WITH texts AS (
    SELECT
        if(test_name NOT IN (SELECT unnest(tokens) FROM missing_tokens), test_name, '') AS test_name,
        unnest(['voltage', 'temperature', 'frequency', 'execution_time']) AS feature,
        unnest([logged.voltage, logged.temperature, logged.frequency, logged.execution_time]) AS text,
        unnest([voltage, temperature, frequency, execution_time]) AS value
    FROM checked_archive
)
SELECT
    test_name,
    feature,
    count(*) AS total,
    count(*) FILTER (text IS NULL OR text IN (SELECT unnest(tokens) FROM missing_tokens)) AS n_missing,
    count(*) FILTER (value IS NULL AND text NOT IN (SELECT unnest(tokens) FROM missing_tokens)) AS n_unparsable,
    count(*) FILTER (value < lo) AS n_below,
    count(*) FILTER (value >= lo AND value > hi) AS n_above,
    count(*) FILTER (value BETWEEN lo AND hi) AS n_valid
FROM texts
JOIN reading_limits USING (feature)
GROUP BY test_name, feature
