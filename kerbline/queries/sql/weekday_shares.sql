-- uses: crashes_by_weekday, violations_by_weekday
SELECT *, 100 * total / sum(total) OVER (PARTITION BY series) AS pct
FROM (
    SELECT 'crashes' AS series, weekday, total_crashes AS total FROM crashes_by_weekday
    UNION ALL
    SELECT 'violations', weekday, total_violations FROM violations_by_weekday
)
