-- uses: road_defect_flow_nodes
SELECT s.node_id AS source_id, t.node_id AS target_id, s.label AS source_label,
       t.label AS target_label, h.total_crashes
FROM road_defect_hotspots h
JOIN road_defect_flow_nodes s ON s.label = road_defect
JOIN road_defect_flow_nodes t ON t.label IS NOT DISTINCT FROM crash_place
