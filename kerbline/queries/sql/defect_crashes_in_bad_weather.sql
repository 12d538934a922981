SELECT crash_seq, road_defect, weather_condition
FROM staged_crashes
WHERE road_defect IN ('RUT', 'HOLES', 'WORN SURFACE') AND weather_condition IN ('RAIN', 'SNOW')
