SELECT * FROM staged_violations
