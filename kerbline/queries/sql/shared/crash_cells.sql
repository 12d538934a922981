-- uses: typed_crashes
SELECT floor(256 * x)::BIGINT AS cell_x, floor(256 * y)::BIGINT AS cell_y, count(*) AS crashes
FROM typed_crashes
WHERE positioned
GROUP BY ALL
