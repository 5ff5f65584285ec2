-- The spellings that have a more common twin.
WITH spellings AS (
    SELECT
        column_name,
        spelling,
        upper(regexp_replace(spelling, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS tidied,
        count(*) AS records
    FROM clean_logs UNPIVOT (spelling FOR column_name IN (device_id, batch_id, test_name, error_code))
    WHERE spelling <> ''
    GROUP BY ALL
), usual AS (
    SELECT DISTINCT ON (column_name, tidied) * FROM spellings ORDER BY records DESC, spelling
)
SELECT column_name, variant.spelling, variant.records, usual.spelling AS usual_spelling, usual.records AS usual_records
FROM spellings AS variant
JOIN usual USING (column_name, tidied)
WHERE variant.spelling <> usual.spelling
