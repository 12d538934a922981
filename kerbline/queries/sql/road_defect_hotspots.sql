-- uses: build_datatable
SELECT road_defect, crash_place, count(*) AS total_crashes,
       rank() OVER (PARTITION BY road_defect ORDER BY count(*) DESC) AS place_rank
FROM build_datatable
WHERE road_defect IN ('RUT', 'HOLES', 'WORN SURFACE')
GROUP BY road_defect, crash_place
QUALIFY place_rank <= 5
