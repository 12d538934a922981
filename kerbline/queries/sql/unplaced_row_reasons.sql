-- uses: border_distances
WITH staged AS (
    SELECT 'crashes' AS feed, crash_seq AS seq, x, y, poly_seq, place FROM placed_crashes
    UNION ALL
    SELECT 'violations', entry_seq, x, y, poly_seq, place FROM placed_violations
)
SELECT feed, reason, count(*) AS row_count, min(seq) AS first_seq
FROM (
    SELECT *, CASE
        WHEN x = 0 OR y = 0 THEN 'no_coordinates'
        WHEN place IS NOT NULL THEN 'placed'
        WHEN poly_seq IS NOT NULL THEN 'unnamed_area'
        WHEN [x, y] IN (SELECT [x, y] FROM border_distances WHERE distance <= 1e-12)
            THEN 'on_border'
        WHEN [y, x] IN (SELECT [x, y] FROM containment WHERE layer = 'areas') THEN 'swapped'
        ELSE 'outside' END AS reason
    FROM staged
)
GROUP BY ALL
