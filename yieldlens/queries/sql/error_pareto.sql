-- The error codes by falling frequency, with their cumulative share.
SELECT
    *,
    row_number() OVER ranked AS place,
    sum(failures) OVER ranked / sum(failures) OVER () * 100 AS cumulative_pct,
    (sum(failures) OVER ranked - failures) * 5 < sum(failures) OVER () * 4 AS is_major
FROM (
    SELECT error_code, failure_category, count(*) AS failures, count(DISTINCT device_id) AS devices
    FROM error_analysis
    GROUP BY error_code, failure_category
)
WINDOW ranked AS (ORDER BY failures DESC, error_code)
