-- Every record of the floor that logs its testers, to be typed and given its reason for rejection.
SELECT * FROM tester_logs
