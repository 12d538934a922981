-- uses: place_day_panel
SELECT place, count(*) AS observed_days, sum(p.violations)::BIGINT AS violations,
       sum(p.crashes)::BIGINT AS crashes,
       nullif(corr(p.violations, p.crashes), 'nan') AS correlation
FROM place_day_panel p
WHERE place IS NOT NULL AND violation_rows > 0
GROUP BY place
