-- uses: typed_violations, crash_violation_pairs
SELECT crash_seq, p.date_r, day_position, entry_seq, violations
FROM crash_violation_pairs p
LEFT JOIN typed_violations USING (entry_seq)
WHERE p.date_r >= '2023-01-01'
