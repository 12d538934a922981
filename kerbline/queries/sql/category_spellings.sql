SELECT column_name, category, count(DISTINCT spelling) AS spellings,
       count(*) FILTER (spelling = category) AS exact_rows,
       count(*) FILTER (spelling <> category) AS variant_rows
FROM (
    SELECT *, upper(trim(spelling, ' ' || chr(160))) AS category
    FROM staged_crashes
    UNPIVOT (spelling FOR column_name IN (road_defect, traffic_control_device, weather_condition))
)
WHERE category <> ''
GROUP BY ALL
