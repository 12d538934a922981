-- uses: placed_crashes, camera_distances
SELECT place, count(*) AS crashes, count(*) FILTER (watched) AS watched_crashes,
       100 * watched_crashes / crashes AS pct
FROM (
    SELECT place, EXISTS (
        SELECT 1
        FROM camera_distances d JOIN typed_violations v ON v.x = site_x AND v.y = site_y
        WHERE d.x = c.x AND d.y = c.y AND metres <= 200 AND v.date_r = c.date_r AND camera_id <> ''
    ) AS watched
    FROM placed_crashes c
    WHERE place IS NOT NULL AND date_r IS NOT NULL
)
GROUP BY place
