SELECT * FROM staged_crashes
UNION ALL BY NAME
SELECT * FROM staged_violations
