-- uses: camera_days
SELECT camera_id, date_r + 1 AS gap_start, lead(date_r) OVER camera - 1 AS gap_end,
       lead(date_r) OVER camera - date_r - 1 AS gap_days
FROM camera_days
WINDOW camera AS (PARTITION BY camera_id ORDER BY date_r)
QUALIFY gap_days >= 3
