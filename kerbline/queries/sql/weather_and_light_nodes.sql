-- uses: crashes_by_weather_and_light
WITH links AS (
    SELECT *, row_number() OVER (ORDER BY weather_condition, lighting_condition) AS nth
    FROM crashes_by_weather_and_light
), ends AS (
    SELECT weather_condition AS label, [0, nth] AS seen FROM links
    UNION ALL
    SELECT lighting_condition, [1, nth] FROM links
)
SELECT row_number() OVER (ORDER BY min(seen)) - 1 AS node_id, label,
       (SELECT sum(total_crashes)::BIGINT FROM links
        WHERE weather_condition IS NOT DISTINCT FROM label
           OR lighting_condition IS NOT DISTINCT FROM label) AS total_crashes
FROM ends
GROUP BY label
