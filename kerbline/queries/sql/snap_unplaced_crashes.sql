-- uses: border_distances
SELECT crash_seq, seq AS poly_seq, name AS community,
       if(distance < 1e-10, 0, distance) AS distance_deg
FROM placed_crashes
LEFT JOIN (
    SELECT *
    FROM (
        SELECT * FROM border_distances
        WHERE distance <= 0.01
        QUALIFY distance <= min(distance) OVER (PARTITION BY x, y) + 1e-10
    )
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY seq, distance) = 1
) USING (x, y)
WHERE positioned AND placed_crashes.poly_seq IS NULL
