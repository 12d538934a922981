-- uses: containment
SELECT crash_seq, z.seq AS zone_seq, z.name AS zone_name
FROM typed_crashes c
LEFT JOIN containment z ON z.layer = 'zones' AND z.x = c.x AND z.y = c.y
