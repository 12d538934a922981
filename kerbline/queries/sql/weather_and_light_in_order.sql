-- uses: crashes_by_weather_and_light
FROM crashes_by_weather_and_light ORDER BY weather_condition, total_crashes DESC, lighting_condition
