-- uses: build_datatable
SELECT row_number() OVER (ORDER BY weather_condition, count(*) DESC, crash_place) AS row_no,
       weather_condition, crash_place, count(*) AS total_crashes
FROM build_datatable
WHERE weather_condition IN ('RAIN', 'SNOW') AND crash_place IS NOT NULL
GROUP BY weather_condition, crash_place
