-- The typed, valid archive records.
SELECT * EXCLUDE (logged, reject_reason) FROM checked_archive WHERE reject_reason IS NULL
