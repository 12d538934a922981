-- uses: containment
SELECT c.*, p.seq AS poly_seq, p.name AS place
FROM typed_crashes c
LEFT JOIN containment p ON p.layer = 'areas' AND p.x = c.x AND p.y = c.y
