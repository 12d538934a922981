SELECT isodow(crash_date) AS weekday_no, dayname(crash_date) AS weekday,
       avg(coalesce(posted_speed_limit, 0)) AS avg_speed_limit
FROM staged_crashes
WHERE crash_date >= '2023-01-01'
GROUP BY ALL
