-- uses: build_datatable
SELECT row_number() OVER (ORDER BY count(*) DESC, crash_place NULLS LAST) AS row_no, crash_place,
       count(*) AS total_crashes
FROM build_datatable
WHERE traffic_control_device = 'NO CONTROLS'
GROUP BY crash_place
QUALIFY row_no <= 5
