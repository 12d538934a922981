-- uses: typed_crashes
SELECT grouping(weather_condition, road_defect, traffic_control_device)::BIGINT AS rolled_up,
       weather_condition, road_defect, traffic_control_device, count(*) AS crashes,
       count(*) FILTER (injuries_total >= 1) AS injury_crashes,
       injury_crashes / crashes AS injury_rate
FROM typed_crashes
GROUP BY CUBE (weather_condition, road_defect, traffic_control_device)
HAVING count(*) > 0
