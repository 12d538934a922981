-- uses: typed_crashes
SELECT array_to_string(list_sort([a, b, c, d, e, f, g]), ' & ') AS conditions, count(*) AS crashes,
       count(*) FILTER (injured) AS injury_crashes, injury_crashes / crashes AS confidence,
       injury_crashes / crashes / nullif(any_value(overall), 0) AS lift
FROM (
    SELECT 'weather_condition=' || nullif(weather_condition, '') AS a,
           'lighting_condition=' || nullif(lighting_condition, '') AS b,
           'roadway_surface_cond=' || nullif(roadway_surface_cond, '') AS c,
           'road_defect=' || nullif(road_defect, '') AS d,
           'traffic_control_device=' || nullif(traffic_control_device, '') AS e,
           'first_crash_type=' || nullif(first_crash_type, '') AS f,
           'prim_contributory_cause=' || nullif(prim_contributory_cause, '') AS g,
           injuries_total >= 1 AS injured, count(*) OVER () AS total,
           avg((injuries_total >= 1)::INTEGER) OVER () AS overall
    FROM typed_crashes
)
GROUP BY CUBE (a, b, c, d, e, f, g)
HAVING list_count([a, b, c, d, e, f, g]) = 7 - bit_count(grouping(a, b, c, d, e, f, g))
   AND list_count([a, b, c, d, e, f, g]) > 0
   AND 100 * count(*) >= any_value(total)
