-- Every record of every delivery as a list of values. The header has record_no 1.
WITH lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_id, split(regexp_replace(csv_text, '^\x{FEFF}', ''), chr(10)) AS parts FROM log_files)
), quoted AS (
    SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER earlier, 0) % 2 = 1 AS continues
    FROM lines
    WINDOW earlier AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), records AS (
    SELECT file_id, first_line, regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r$', '') AS record
    FROM (
        SELECT *, max(line_no) FILTER (NOT continues) OVER (PARTITION BY file_id ORDER BY line_no) AS first_line
        FROM quoted
    )
    GROUP BY file_id, first_line
)
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY first_line) AS record_no,
    [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM records
WHERE record <> ''
