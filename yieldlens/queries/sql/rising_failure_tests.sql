-- The trend of the failure rate, per test and overall.
WITH points AS (
    SELECT
        unnest([test_name, '']) AS test_name,
        result,
        ts::DATE - DATE '1970-01-01' AS x,
        if(result = 'FAIL', 100, 0) AS y
    FROM clean_logs
), lines AS (
    SELECT
        test_name,
        count(*) AS total,
        count(*) FILTER (result = 'FAIL') AS failures,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope_pct_per_day,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) * sqrt(total) END AS z
    FROM points
    WHERE test_name IS NOT NULL
    GROUP BY test_name
)
SELECT
    * EXCLUDE (z),
    round_even(z * 1000, 0) / 1000 AS z_score,
    CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'flat' END AS direction
FROM lines
