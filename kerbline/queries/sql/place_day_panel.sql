-- uses: placed_crashes, placed_violations
SELECT place, date_r, count(crash_seq) AS crashes,
       coalesce(sum(injuries_total), 0)::BIGINT AS injuries, count(entry_seq) AS violation_rows,
       coalesce(sum(violations), 0)::BIGINT AS violations,
       count(DISTINCT nullif(camera_id, '')) AS cameras
FROM (FROM placed_crashes UNION ALL BY NAME FROM placed_violations)
WHERE date_r IS NOT NULL
GROUP BY place, date_r
