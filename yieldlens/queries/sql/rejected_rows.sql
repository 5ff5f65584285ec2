-- The invalid archive records, as logged.
SELECT unnest(logged), reject_reason FROM checked_archive WHERE reject_reason IS NOT NULL
