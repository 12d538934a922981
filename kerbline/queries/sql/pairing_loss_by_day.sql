-- uses: typed_violations, crash_violation_pairs
SELECT coalesce(p.date_r, v.date_r) AS date_r, count(crash_seq) AS crashes,
       count(v.entry_seq) AS violation_rows, count(p.entry_seq) AS paired_rows,
       count(*) FILTER (crash_seq IS NULL) AS lost_rows,
       coalesce(sum(violations) FILTER (crash_seq IS NOT NULL), 0)::BIGINT AS paired_violations,
       coalesce(sum(violations) FILTER (crash_seq IS NULL), 0)::BIGINT AS lost_violations
FROM crash_violation_pairs p
FULL JOIN typed_violations v ON v.entry_seq = p.entry_seq
WHERE coalesce(p.date_r, v.date_r) >= '2023-01-01'
GROUP BY 1
