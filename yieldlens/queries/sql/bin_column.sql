-- The clean records with their temperature range.
SELECT * EXCLUDE (voltage_bin, execution_time_bin) FROM bin_readings
