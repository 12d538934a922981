-- uses: crashes_by_weather_and_light
SELECT 2::BIGINT AS depth, *, total_crashes::DOUBLE AS weighted_mean
FROM crashes_by_weather_and_light
UNION ALL
SELECT 1, weather_condition, NULL, sum(total_crashes)::BIGINT,
       sum(total_crashes ^ 2) / sum(total_crashes)
FROM crashes_by_weather_and_light
GROUP BY weather_condition
