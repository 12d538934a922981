-- uses: road_defect_hotspots
WITH links AS (
    SELECT *, row_number() OVER (ORDER BY road_defect, total_crashes DESC, crash_place) AS nth
    FROM road_defect_hotspots
), ends AS (
    SELECT road_defect AS label, [0, nth] AS seen FROM links
    UNION ALL
    SELECT crash_place, [1, nth] FROM links
)
SELECT row_number() OVER (ORDER BY min(seen)) - 1 AS node_id, label,
       (SELECT sum(total_crashes)::BIGINT FROM links
        WHERE road_defect = label OR crash_place IS NOT DISTINCT FROM label) AS total_crashes
FROM ends
GROUP BY label
