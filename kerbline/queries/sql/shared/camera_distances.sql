-- uses: typed_crashes, typed_violations
-- Metres from each crash position to each camera position up to a kilometre away.
SELECT *
FROM (
    SELECT c.x, c.y, s.x AS site_x, s.y AS site_y,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(s.y - c.y) / 2) ^ 2
               + cos(radians(c.y)) * cos(radians(s.y)) * sin(radians(s.x - c.x) / 2) ^ 2)))
               AS metres
    FROM (SELECT DISTINCT x, y FROM typed_crashes WHERE positioned) c
    JOIN (SELECT DISTINCT x, y FROM typed_violations WHERE positioned) s
      ON s.y BETWEEN c.y - 0.01 AND c.y + 0.01
)
WHERE metres <= 1000
