-- uses: placed_crashes
-- A ring counts as a hole if an odd number of the polygon's other rings hold its leftmost vertex.
WITH loops AS (
    SELECT seq, ring_no, abs(sum((x1 + x2) * (y2 - y1))) / 2 AS size, min(x1) AS x,
           arg_min(y1, x1) AS y, min(y1) AS low, max(y1) AS high
    FROM edges
    WHERE layer = 'areas'
    GROUP BY seq, ring_no
), signed AS (
    SELECT *, (SELECT count(*) FROM edges e
               WHERE e.layer = 'areas' AND e.seq = l.seq AND e.ring_no <> l.ring_no
                 AND (y1 <= y) <> (y2 <= y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) AS depth
    FROM loops l
)
SELECT *, crashes / nullif(area_km2, 0) AS crashes_per_km2
FROM (
    SELECT poly_seq, community,
           (SELECT count(*) FROM placed_crashes c WHERE c.poly_seq = a.poly_seq) AS crashes,
           coalesce((SELECT sum(if(depth % 2 = 0, size, -size)) * 111.195 ^ 2
                            * cos(radians((min(low) + max(high)) / 2))
                     FROM signed WHERE seq = a.poly_seq), 0) AS area_km2
    FROM community_areas a
)
