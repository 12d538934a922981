-- uses: crash_cells
SELECT *, (near_crashes - avg(crashes) OVER () * near_cells) / nullif(
              stddev_pop(crashes) OVER () * sqrt(
                  (count(*) OVER () * near_cells - near_cells ^ 2)
                  / nullif(count(*) OVER () - 1, 0)), 0) AS z_score
FROM (
    SELECT a.cell_x, a.cell_y, a.crashes, count(*) AS near_cells,
           sum(b.crashes)::BIGINT AS near_crashes
    FROM crash_cells a
    JOIN crash_cells b
      ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1 AND abs(b.cell_y - a.cell_y) <= 1
    GROUP BY 1, 2, 3
)
