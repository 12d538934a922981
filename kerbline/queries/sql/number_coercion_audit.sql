-- uses: numbers
SELECT feed, column_name, count(*) FILTER (missing) AS missing_rows,
       count(*) FILTER (NOT missing AND cleaned IS NULL) AS junk_rows,
       count(*) FILTER (cleaned <> number) AS truncated_rows,
       count(*) FILTER (cleaned = number) AS intact_rows
FROM (
    SELECT *, coalesce(trim(text, ' '), '') = '' AS missing,
           if(column_name IN ('latitude', 'longitude'), number, whole) AS cleaned
    FROM (
        SELECT 'crashes' AS feed, column_name, text
        FROM staged_crashes UNPIVOT INCLUDE NULLS (text FOR column_name IN (
            injuries_total, crash_hour, crash_day_of_week, crash_month, latitude, longitude))
        UNION ALL
        SELECT 'violations', column_name, text
        FROM staged_violations UNPIVOT INCLUDE NULLS (text FOR column_name IN (
            violations, latitude, longitude))
    )
    LEFT JOIN numbers USING (text)
)
GROUP BY ALL
