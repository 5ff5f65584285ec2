-- Every message once, to be typed and given its reason for rejection.
SELECT DISTINCT * FROM log_feed
