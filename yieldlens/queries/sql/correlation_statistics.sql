-- Each reading's correlation with failure, per test and, under a null test, overall.
-- The p-value integrates the density of r by the midpoint rule, over the angle whose sine is r.
WITH correlations AS (
    SELECT
        test_name,
        feature,
        count(*) AS n,
        if(min(value) < max(value) AND min(result) < max(result), corr(value, (result = 'FAIL')::INT), NULL) AS r
    FROM clean_readings
    GROUP BY GROUPING SETS ((feature), (test_name, feature))
    HAVING n >= 10 AND (grouping(test_name) = 1 OR test_name IS NOT NULL)
), tails AS (
    SELECT
        *,
        asin(least(abs(r), 1)) AS angle,
        least(pi() / 2 - angle, 9 / sqrt(n), 40 / (n * tan(angle))) / 20000 AS step,
        2 * exp(lgamma((n - 1) / 2) - lgamma((n - 2) / 2)) / sqrt(pi()) AS scale
    FROM correlations
), integrated AS (
    SELECT *, scale * step * list_sum([pow(cos(angle + (i + 0.5) * step), n - 3) FOR i IN range(20000)]) AS p
    FROM tails
)
SELECT
    test_name,
    feature,
    n,
    round_even(r * 10000, 0) / 10000 AS correlation,
    CASE WHEN r IS NULL THEN NULL WHEN p < 1e-300 THEN 0 ELSE p END AS p_value,
    coalesce(p_value < 0.05, false) AS significant,
    CASE WHEN abs(r) > 0.3 THEN 'Strong' WHEN abs(r) > 0.1 THEN 'Moderate' ELSE 'Weak' END AS strength
FROM integrated
