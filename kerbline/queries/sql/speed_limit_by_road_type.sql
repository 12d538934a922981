SELECT trafficway_type, avg(posted_speed_limit) AS avg_speed_limit FROM staged_crashes GROUP BY ALL
