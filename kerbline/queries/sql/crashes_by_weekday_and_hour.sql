-- uses: typed_crashes
SELECT slot // 24 + 1 AS weekday_no, slot % 24 AS hour_of_day, count(crash_seq) AS crashes,
       coalesce(sum(injuries_total), 0)::BIGINT AS injuries,
       avg(posted_speed_limit) AS avg_speed_limit
FROM range(168) AS hours(slot)
LEFT JOIN (FROM typed_crashes WHERE crash_date >= '2023-01-01')
  ON slot = 24 * (isodow(crash_date) - 1) + hour(crash_date)
GROUP BY slot
