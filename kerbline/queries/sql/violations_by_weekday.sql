-- uses: crash_violation_pairs
SELECT isodow(date_r) AS weekday_no, dayname(date_r) AS weekday, count(*) AS total_violations
FROM crash_violation_pairs
WHERE date_r >= '2023-01-01' AND entry_seq IS NOT NULL
GROUP BY ALL
