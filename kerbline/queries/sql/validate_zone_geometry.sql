-- uses: edges
WITH zone_rings AS (
    SELECT seq, unnest(rings) AS ring FROM polygons WHERE layer = 'zones' AND complete
)
SELECT seq AS zone_seq, 'no_geometry' AS fault FROM polygons WHERE layer = 'zones' AND NOT complete
UNION
SELECT seq, 'too_few_vertices' FROM zone_rings WHERE len(ring) < 4
UNION
SELECT seq, 'unclosed' FROM zone_rings WHERE ring[1][:2] <> ring[-1][:2]
UNION
SELECT seq, 'out_of_range' FROM edges WHERE layer = 'zones' AND (abs(x1) > 180 OR abs(y1) > 90)
UNION
SELECT seq, 'self_crossing'
FROM edges a JOIN edges b USING (layer, seq)
WHERE layer = 'zones'
  AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
    * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
  AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
    * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
