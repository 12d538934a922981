SELECT street_name, min(crash_date) AS first_crash, max(crash_date) AS last_crash,
       count(DISTINCT crash_record_id) AS reports
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY street_name ORDER BY crash_date) AS burst
    FROM (
        SELECT *, crash_date - INTERVAL 30 MINUTE
                  > lag(crash_date) OVER (PARTITION BY street_name ORDER BY crash_date) AS opens
        FROM staged_crashes
        WHERE crash_date IS NOT NULL AND street_name <> '' AND crash_record_id <> ''
    )
)
GROUP BY street_name, burst
HAVING reports >= 3
