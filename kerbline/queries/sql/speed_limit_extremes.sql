SELECT min(posted_speed_limit) AS range_low, max(posted_speed_limit) AS range_high
FROM staged_crashes
