-- uses: containment
SELECT v.*, p.seq AS poly_seq, p.name AS place
FROM typed_violations v
LEFT JOIN containment p ON p.layer = 'areas' AND p.x = v.x AND p.y = v.y
