-- uses: weather_crash_places
SELECT 2::BIGINT AS depth, weather_condition, crash_place, total_crashes,
       total_crashes::DOUBLE AS colour_value
FROM weather_crash_places
UNION ALL
SELECT 1, weather_condition, NULL, sum(total_crashes)::BIGINT,
       sum(total_crashes ^ 2) / sum(total_crashes)
FROM weather_crash_places
GROUP BY weather_condition
