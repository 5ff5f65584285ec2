-- The clean records with the ranges of three readings.
SELECT log.*, t.bin_label AS temperature_bin, v.bin_label AS voltage_bin, e.bin_label AS execution_time_bin
FROM clean_logs AS log
LEFT JOIN (SELECT * FROM reading_bins WHERE feature = 'temperature') AS t
    ON temperature > t.bin_lo AND temperature <= t.bin_hi
LEFT JOIN (SELECT * FROM reading_bins WHERE feature = 'voltage') AS v
    ON voltage > v.bin_lo AND voltage <= v.bin_hi
LEFT JOIN (SELECT * FROM reading_bins WHERE feature = 'execution_time') AS e
    ON execution_time > e.bin_lo AND execution_time <= e.bin_hi
