-- uses: crashes_by_weather_and_light
SELECT *, 100 * total_crashes / sum(total_crashes) OVER (PARTITION BY weather_condition) AS pct
FROM crashes_by_weather_and_light
