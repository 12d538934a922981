-- uses: crash_cells
WITH RECURSIVE dense AS (
    SELECT * FROM crash_cells QUALIFY crashes > avg(crashes) OVER ()
), reach AS (
    SELECT *, cell_x AS x, cell_y AS y, crashes AS n FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, r.crashes, d.cell_x, d.cell_y, d.crashes
    FROM reach r JOIN dense d ON d.cell_x BETWEEN x - 1 AND x + 1 AND abs(d.cell_y - y) <= 1
)
SELECT cell_x, cell_y, crashes, min(x) AS cluster_x, first(y ORDER BY x, y) AS cluster_y,
       count(*) AS cluster_cells, sum(n)::BIGINT AS cluster_crashes
FROM reach
GROUP BY ALL
