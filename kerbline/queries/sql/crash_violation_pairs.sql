-- uses: crash_day_positions
SELECT crash_seq, c.date_r, if(c.date_r IS NULL, NULL, c.day_position) AS day_position,
       entry_seq, camera_id
FROM crash_day_positions c
LEFT JOIN (
    SELECT entry_seq, camera_id, violation_date::DATE AS date_r,
           row_number() OVER (PARTITION BY violation_date::DATE ORDER BY entry_seq) - 1 AS nth
    FROM staged_violations
) v ON v.date_r = c.date_r AND v.nth = c.day_position
