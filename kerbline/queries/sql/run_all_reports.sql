-- uses: top_crash_places, top_violation_places, crashes_by_weekday, violations_by_weekday
-- uses: road_defect_hotspots, weather_crash_places, uncontrolled_crash_places
-- uses: avg_speed_limit_by_weekday
SELECT 'top_crash_places' AS report, NULL AS category, place AS label, total_crashes AS measure
FROM top_crash_places
UNION ALL
SELECT 'top_violation_places', NULL, place, total_violations FROM top_violation_places
UNION ALL
SELECT 'crashes_by_weekday', NULL, weekday, total_crashes FROM crashes_by_weekday
UNION ALL
SELECT 'violations_by_weekday', NULL, weekday, total_violations FROM violations_by_weekday
UNION ALL
SELECT 'road_defect_hotspots', road_defect, crash_place, total_crashes FROM road_defect_hotspots
UNION ALL
SELECT 'weather_crash_places', weather_condition, crash_place, total_crashes
FROM weather_crash_places
UNION ALL
SELECT 'uncontrolled_crash_places', NULL, crash_place, total_crashes FROM uncontrolled_crash_places
UNION ALL
SELECT 'avg_speed_limit_by_weekday', NULL, weekday, avg_speed_limit FROM avg_speed_limit_by_weekday
