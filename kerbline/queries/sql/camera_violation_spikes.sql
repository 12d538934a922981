-- uses: camera_days
SELECT d.*, count(*) AS history_days, median(h.violations::DOUBLE) AS baseline
FROM camera_days d
JOIN camera_days h ON h.camera_id = d.camera_id AND d.date_r - h.date_r BETWEEN 1 AND 28
GROUP BY 1, 2, 3
HAVING history_days >= 14 AND d.violations > 3 * baseline
