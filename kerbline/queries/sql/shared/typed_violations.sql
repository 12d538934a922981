-- uses: numbers
SELECT *, x <> 0 AND y <> 0 AND abs(x) <= 180 AND abs(y) <= 90 AS positioned
FROM (
    SELECT v.* REPLACE (coalesce(n.whole, 0) AS violations), violation_date::DATE AS date_r,
           coalesce(lon.number, 0) AS x, coalesce(lat.number, 0) AS y
    FROM staged_violations v
    LEFT JOIN numbers n ON n.text = v.violations
    LEFT JOIN numbers lon ON lon.text = v.longitude
    LEFT JOIN numbers lat ON lat.text = v.latitude
)
