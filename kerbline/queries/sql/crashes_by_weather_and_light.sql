SELECT weather_condition, lighting_condition, count(*) AS total_crashes
FROM staged_crashes
GROUP BY ALL
