-- uses: build_datatable
SELECT row_number() OVER (ORDER BY count(*) DESC, crash_place) AS row_no, crash_place AS place,
       count(*) AS total_crashes
FROM build_datatable
WHERE crash_place IS NOT NULL
GROUP BY crash_place
QUALIFY row_no <= 5
