-- The survival curve of the devices.
WITH devices AS (
    SELECT
        floor(epoch(coalesce(min(ts) FILTER (result = 'FAIL'), max(ts)) - min(ts)) / 3600)::BIGINT AS elapsed_hours,
        bool_or(result = 'FAIL') AS has_failed
    FROM clean_logs
    WHERE device_id IS NOT NULL
    GROUP BY device_id
), hours AS (
    SELECT
        elapsed_hours,
        sum(count(*)) OVER (ORDER BY elapsed_hours DESC)::BIGINT AS at_risk,
        count(*) FILTER (has_failed) AS failed,
        count(*) FILTER (NOT has_failed) AS censored
    FROM devices
    GROUP BY elapsed_hours
)
SELECT *, product(1 - failed / at_risk) OVER (ORDER BY elapsed_hours) AS survival FROM hours
