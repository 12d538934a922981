-- uses: placed_crashes
SELECT place, date_r, count(*) AS crashes, sum(injuries_total)::BIGINT AS injuries,
       count(*) FILTER (load_date - date_r > 30) AS late_crashes
FROM placed_crashes
WHERE date_r IS NOT NULL
GROUP BY place, date_r
