SELECT crash_record_id, crash_seq, lag(crash_seq) OVER field AS previous_seq, column_name,
       lag(new_value) OVER field AS old_value, new_value
FROM (
    SELECT crash_seq, COLUMNS(* EXCLUDE (crash_seq, load_date))::VARCHAR
    FROM staged_crashes
    WHERE crash_record_id <> ''
) UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
    COLUMNS(* EXCLUDE (crash_seq, crash_record_id))))
WINDOW field AS (PARTITION BY crash_record_id, column_name ORDER BY crash_seq)
QUALIFY previous_seq IS NOT NULL AND old_value IS DISTINCT FROM new_value
