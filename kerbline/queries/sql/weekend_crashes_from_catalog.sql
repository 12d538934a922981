-- uses: build_datatable
SELECT date_trunc('month', date_r)::DATE AS month, crash_place, count(*) AS crashes,
       count(*) FILTER (hour(crash_date) < 6 OR hour(crash_date) >= 22) AS night_crashes,
       count(*) FILTER (injuries_total > 0) AS injury_crashes
FROM build_datatable
WHERE isodow(date_r) IN (6, 7)
GROUP BY ALL
