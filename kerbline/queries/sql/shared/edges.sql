-- uses: polygons
SELECT layer, seq, name, ring_no, ring[i][1] AS x1, ring[i][2] AS y1,
       ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
FROM (
    SELECT *, generate_subscripts(ring, 1) AS i
    FROM (
        SELECT layer, seq, name, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
        FROM polygons
        WHERE complete
    )
)
