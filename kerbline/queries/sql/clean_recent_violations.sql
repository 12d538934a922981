-- uses: replaced_violations
SELECT * FROM replaced_violations WHERE violation_date >= '2024-01-01'
