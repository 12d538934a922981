-- uses: placed_crashes
WITH monthly AS (
    SELECT place, date_trunc('month', date_r)::DATE AS month_start, count(*) AS crashes
    FROM placed_crashes
    WHERE place IS NOT NULL AND date_r IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, coalesce(m.crashes, 0) AS previous_month, coalesce(y.crashes, 0) AS previous_year,
       100 * (a.crashes - y.crashes) / y.crashes AS yearly_change_pct,
       rank() OVER (PARTITION BY a.month_start ORDER BY a.crashes DESC) AS place_rank
FROM monthly a
LEFT JOIN monthly m ON m.place = a.place AND m.month_start = a.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.place = a.place AND y.month_start = a.month_start - INTERVAL 1 YEAR
