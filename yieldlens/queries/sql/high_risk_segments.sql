-- The segments that fail over 1.5 times as often as each of their parents.
WITH segments AS (
    SELECT
        [
            if(grouping(test_name) = 1, '', test_name),
            if(grouping(batch_id) = 1, '', batch_id),
            if(grouping(temperature_bin) = 1, '', temperature_bin),
            if(grouping(voltage_bin) = 1, '', voltage_bin)
        ] AS segment,
        count(*) AS total,
        count(*) FILTER (result = 'FAIL') AS failures
    FROM bin_readings
    GROUP BY CUBE (test_name, batch_id, temperature_bin, voltage_bin)
), children AS (
    SELECT *, unnest([1, 2, 3, 4]) AS released
    FROM segments
    WHERE failures >= 10 AND list_count(segment) = 4 AND list_contains(segment, '')
)
SELECT
    child.segment[1] AS test_name,
    child.segment[2] AS batch_id,
    child.segment[3] AS temperature_bin,
    child.segment[4] AS voltage_bin,
    child.total,
    child.failures,
    child.failures / child.total * 100 AS failure_pct,
    max(parent.failures / parent.total * 100) AS parent_pct
FROM children AS child
JOIN segments AS parent
    ON parent.segment = child.segment[1:released - 1] || [''] || child.segment[released + 1:4]
WHERE child.segment[released] <> ''
GROUP BY child.segment, child.total, child.failures
HAVING bool_and(2 * child.failures * parent.total > 3 * parent.failures * child.total)
