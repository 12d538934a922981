-- uses: placed_crashes, link_duplicate_reports
SELECT place, count(*) AS crash_rows, count(*) FILTER (is_latest) AS incidents,
       rank() OVER (ORDER BY crash_rows DESC) AS rank_by_rows,
       rank() OVER (ORDER BY incidents DESC) AS rank_by_incidents
FROM (
    SELECT *, crash_seq = max(crash_seq) OVER (PARTITION BY incident_seq) AS is_latest
    FROM placed_crashes JOIN link_duplicate_reports USING (crash_seq)
)
WHERE crash_date >= '2023-01-01' AND place IS NOT NULL
GROUP BY place
