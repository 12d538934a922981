-- uses: typed_violations
SELECT camera_id, date_r, sum(violations)::BIGINT AS violations
FROM typed_violations
WHERE camera_id <> ''
GROUP BY ALL
