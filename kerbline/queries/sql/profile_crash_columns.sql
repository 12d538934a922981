SELECT column_name, coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (text = ''), 0)::BIGINT AS empty_rows,
       count(*) FILTER (text <> '') AS distinct_values,
       coalesce(max(length(text)), 0) AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text <> '') AS top_value,
       coalesce(max(n) FILTER (text <> ''), 0) AS top_rows
FROM (
    SELECT column_name, text, count(*) AS n
    FROM staged_crashes UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(
        * EXCLUDE (crash_seq, load_date, crash_date, date_police_notified, posted_speed_limit))))
    GROUP BY ALL
)
GROUP BY ALL
