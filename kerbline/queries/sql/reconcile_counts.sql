-- uses: crash_violation_pairs
SELECT 'crashes' AS feed, count(*) AS staged_rows, count(*) - count(crash_date) AS undated_rows,
       count(*) FILTER (crash_date < '2023-01-01') AS early_rows,
       count(*) FILTER (crash_date >= '2023-01-01') AS extracted_rows,
       (SELECT count(*) FROM crash_violation_pairs WHERE date_r >= '2023-01-01') AS served_rows
FROM staged_crashes
UNION ALL
SELECT 'violations', count(*), count(*) - count(violation_date),
       count(*) FILTER (violation_date < '2023-01-01'),
       count(*) FILTER (violation_date >= '2023-01-01'),
       (SELECT count(entry_seq) FROM crash_violation_pairs WHERE date_r >= '2023-01-01')
FROM staged_violations
