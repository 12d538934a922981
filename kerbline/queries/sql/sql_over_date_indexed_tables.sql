-- uses: build_datatable
SELECT served.date_r, served.crash_place, count(*) AS crashes,
       count(DISTINCT nullif(staged.street_name, '')) AS streets,
       (SELECT count(*)
        FROM staged_violations AS v
        WHERE v.violation_date::DATE = served.date_r
          AND v.violation_date < '2024-01-20 12:00:00') AS day_violation_rows
FROM build_datatable AS served JOIN staged_crashes AS staged USING (crash_seq)
WHERE served.crash_date >= '2023-12-20' AND served.crash_date < '2024-01-20 12:00:00'
GROUP BY served.date_r, served.crash_place
