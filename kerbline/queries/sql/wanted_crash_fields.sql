SELECT crash_seq, load_date, crash_record_id, crash_date, posted_speed_limit,
       traffic_control_device, device_condition, weather_condition, lighting_condition,
       first_crash_type, trafficway_type, alignment, roadway_surface_cond, road_defect, crash_type,
       hit_and_run_i, damage, prim_contributory_cause, sec_contributory_cause, most_severe_injury,
       injuries_total, crash_hour, crash_day_of_week, crash_month, latitude, longitude, location
FROM staged_crashes
