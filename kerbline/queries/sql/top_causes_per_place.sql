-- uses: placed_crashes
SELECT place, prim_contributory_cause AS cause, count(*) AS crashes,
       rank() OVER (PARTITION BY place ORDER BY count(*) DESC) AS cause_rank,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY place) AS pct
FROM placed_crashes
WHERE crash_date >= '2023-01-01' AND place IS NOT NULL AND prim_contributory_cause <> ''
GROUP BY 1, 2
QUALIFY cause_rank <= 5
