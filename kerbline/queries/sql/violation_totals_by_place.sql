-- uses: placed_violations, crash_violation_pairs
SELECT place, count(*) AS violation_rows, sum(v.violations)::BIGINT AS violations,
       count(crash_seq) AS paired_rows,
       rank() OVER (ORDER BY sum(v.violations) DESC) AS rank_by_violations,
       rank() OVER (ORDER BY count(crash_seq) DESC) AS rank_by_paired_rows
FROM placed_violations v
LEFT JOIN crash_violation_pairs USING (entry_seq)
WHERE violation_date >= '2023-01-01'
GROUP BY place
