-- One row per clean record and reading.
SELECT * FROM clean_logs UNPIVOT (value FOR feature IN (temperature, voltage, frequency, execution_time))
