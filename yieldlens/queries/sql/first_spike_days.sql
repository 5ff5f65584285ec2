-- The five earliest spike days.
SELECT date, daily_failures, upper_bound, count(*) OVER () AS spike_count
FROM error_spikes
WHERE window_days = 14 AND is_spike
ORDER BY date
LIMIT 5
