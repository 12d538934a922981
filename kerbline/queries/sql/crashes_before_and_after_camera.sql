-- uses: camera_distances
SELECT camera_id, start_day,
       count(*) FILTER (c.date_r - start_day BETWEEN -90 AND -1) AS crashes_before,
       count(*) FILTER (c.date_r - start_day BETWEEN 0 AND 89) AS crashes_after,
       sum(if(c.date_r - start_day BETWEEN -90 AND -1, injuries_total, 0))::BIGINT
           AS injuries_before,
       sum(if(c.date_r - start_day BETWEEN 0 AND 89, injuries_total, 0))::BIGINT AS injuries_after
FROM (
    SELECT camera_id, date_r AS start_day, x, y
    FROM typed_violations
    WHERE positioned AND camera_id <> ''
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY violation_date, entry_seq) = 1
) s
LEFT JOIN camera_distances d ON site_x = s.x AND site_y = s.y AND metres <= 200
LEFT JOIN typed_crashes c ON c.x = d.x AND c.y = d.y
GROUP BY camera_id, start_day
