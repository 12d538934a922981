SELECT crash_seq, longitude AS crash_longitude, latitude AS crash_latitude FROM staged_crashes
UNION ALL BY NAME
SELECT entry_seq, longitude AS violation_longitude, latitude AS violation_latitude
FROM staged_violations
