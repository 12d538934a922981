SELECT feed, date_trunc('month', date_r)::DATE AS event_month, count(*) AS row_count,
       count(*) FILTER (delay > 30) AS late_rows,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM (
    SELECT 'crashes' AS feed, crash_date::DATE AS date_r, load_date - crash_date::DATE AS delay
    FROM staged_crashes
    UNION ALL
    SELECT 'violations', violation_date::DATE, load_date - violation_date::DATE
    FROM staged_violations
)
WHERE date_r IS NOT NULL
GROUP BY 1, 2
