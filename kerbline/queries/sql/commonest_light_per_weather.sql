-- uses: crashes_by_weather_and_light
SELECT *, rank() OVER (PARTITION BY weather_condition ORDER BY total_crashes DESC) AS "rank"
FROM crashes_by_weather_and_light
QUALIFY "rank" <= 2
