-- uses: placed_crashes, placed_violations
-- Degrees from each position outside every area to each area edge that may be within 0.01.
SELECT x, y, seq, name,
       sqrt((x1 + t * (x2 - x1) - x) ^ 2 + (y1 + t * (y2 - y1) - y) ^ 2) AS distance
FROM (
    SELECT *, greatest(0, least(1, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
                                   / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0))) AS t
    FROM (
        SELECT x, y FROM placed_crashes WHERE poly_seq IS NULL
        UNION
        SELECT x, y FROM placed_violations WHERE poly_seq IS NULL
    )
    JOIN edges ON y BETWEEN least(y1, y2) - 0.02 AND greatest(y1, y2) + 0.02
    WHERE layer = 'areas'
)
