-- uses: build_datatable
SELECT row_number() OVER (ORDER BY count(*) DESC, violation_place) AS row_no,
       violation_place AS place, count(*) AS total_violations
FROM build_datatable
WHERE violation_place IS NOT NULL
GROUP BY violation_place
QUALIFY row_no <= 5
