-- The valid messages with the category of each failure.
SELECT message.*, CASE WHEN result = 'FAIL' THEN coalesce(failure_category, 'Unknown') END AS failure_category
FROM clean_feed AS message
LEFT JOIN error_taxonomy USING (error_code)
