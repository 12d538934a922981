-- uses: camera_distances
SELECT crash_seq, camera_id, metres AS distance_m
FROM typed_crashes
LEFT JOIN (
    SELECT *
    FROM (
        SELECT d.*, camera_id
        FROM camera_distances d
        JOIN (SELECT DISTINCT camera_id, x, y FROM typed_violations WHERE camera_id <> '') s
          ON s.x = site_x AND s.y = site_y
        QUALIFY metres <= min(metres) OVER (PARTITION BY d.x, d.y) + 1e-6
    )
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY camera_id, metres) = 1
) USING (x, y)
