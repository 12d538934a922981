-- uses: numbers
SELECT *, x <> 0 AND y <> 0 AND abs(x) <= 180 AND abs(y) <= 90 AS positioned
FROM (
    SELECT c.* REPLACE (coalesce(posted_speed_limit, 0) AS posted_speed_limit,
                        coalesce(i.whole, 0) AS injuries_total,
                        coalesce(h.whole, 0) AS crash_hour,
                        coalesce(d.whole, 0) AS crash_day_of_week,
                        coalesce(m.whole, 0) AS crash_month),
           crash_date::DATE AS date_r, coalesce(lon.number, 0) AS x, coalesce(lat.number, 0) AS y
    FROM staged_crashes c
    LEFT JOIN numbers i ON i.text = c.injuries_total
    LEFT JOIN numbers h ON h.text = c.crash_hour
    LEFT JOIN numbers d ON d.text = c.crash_day_of_week
    LEFT JOIN numbers m ON m.text = c.crash_month
    LEFT JOIN numbers lon ON lon.text = c.longitude
    LEFT JOIN numbers lat ON lat.text = c.latitude
)
