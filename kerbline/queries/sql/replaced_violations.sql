-- uses: typed_violations
SELECT entry_seq, address, camera_id, violation_date, violations, y AS violation_latitude,
       x AS violation_longitude, location AS violation_location
FROM typed_violations
WHERE violation_date >= '2023-01-01'
