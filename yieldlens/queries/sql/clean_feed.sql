-- The typed, valid messages, each once.
SELECT * EXCLUDE (logged, reject_reason) FROM checked_feed WHERE reject_reason IS NULL
