-- The polygons of both layers, and whether their rings are complete.
SELECT *, coalesce(len(rings) > 0 AND len(list_filter(rings, lambda ring: ring IS NULL OR len(
              list_filter(ring, lambda v: v IS NULL OR len(v) < 2 OR list_count(v) < len(v))) > 0
          )) = 0, false) AS complete
FROM (
    SELECT 'areas' AS layer, poly_seq AS seq, community AS name, rings FROM community_areas
    UNION ALL
    SELECT 'zones', zone_seq, zone_name, rings FROM street_zones
)
