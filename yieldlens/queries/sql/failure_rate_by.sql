-- The share of returned items per supplier and quantity range.
SELECT
    l_suppkey,
    '(' || lo || ', ' || (lo + 10) || ']' AS bin_label,
    count(*) FILTER (l_quantity > lo AND l_quantity <= lo + 10) AS total,
    count(*) FILTER (l_quantity > lo AND l_quantity <= lo + 10 AND l_returnflag = 'R') AS failures,
    round_even(failures / nullif(total, 0) * 100 * 100, 0) / 100 AS failure_rate_pct
FROM (SELECT l_suppkey, l_quantity, l_returnflag, unnest([0, 10, 20, 30, 40]) AS lo FROM lineitem)
WHERE l_returnflag IS NOT NULL AND l_suppkey IS NOT NULL
GROUP BY l_suppkey, lo
