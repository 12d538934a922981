-- uses: placed_crashes, placed_violations, crash_violation_pairs
SELECT c.crash_seq, crash_record_id, crash_date, posted_speed_limit, traffic_control_device,
       device_condition, weather_condition, lighting_condition, first_crash_type, trafficway_type,
       alignment, roadway_surface_cond, road_defect, crash_type, hit_and_run_i, damage,
       prim_contributory_cause, sec_contributory_cause, most_severe_injury, injuries_total,
       crash_hour, crash_day_of_week, crash_month, c.y AS crash_latitude, c.x AS crash_longitude,
       c.place AS crash_place, c.date_r, address, v.camera_id, violation_date, violations,
       v.y AS violation_latitude, v.x AS violation_longitude, v.place AS violation_place
FROM placed_crashes c
JOIN crash_violation_pairs p USING (crash_seq)
LEFT JOIN placed_violations v ON v.entry_seq = p.entry_seq
WHERE crash_date >= '2023-01-01'
