SELECT isodow(crash_date) AS weekday_no, dayname(crash_date) AS weekday, count(*) AS total_crashes
FROM staged_crashes
WHERE crash_date >= '2023-01-01'
GROUP BY ALL
