SELECT crash_seq, crash_date::DATE AS date_r,
       row_number() OVER (PARTITION BY crash_date::DATE ORDER BY crash_seq) - 1 AS day_position
FROM staged_crashes
