-- uses: weather_and_light_nodes
SELECT s.node_id AS source_id, t.node_id AS target_id, c.*
FROM crashes_by_weather_and_light c
JOIN weather_and_light_nodes s ON s.label IS NOT DISTINCT FROM weather_condition
JOIN weather_and_light_nodes t ON t.label IS NOT DISTINCT FROM lighting_condition
