-- uses: typed_crashes, typed_violations, edges
-- The first polygon of each layer that strictly contains each position, as given or swapped.
SELECT layer, x, y, min(seq) AS seq, first(name ORDER BY seq) AS name
FROM (
    SELECT layer, x, y, seq, name
    FROM (
        SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
        FROM (
            SELECT x, y FROM typed_crashes UNION SELECT y, x FROM typed_crashes UNION
            SELECT x, y FROM typed_violations UNION SELECT y, x FROM typed_violations
        )
        JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
        WHERE x <> 0 AND y <> 0
    )
    GROUP BY ALL
    HAVING count_if((y1 <= y AND y < y2 AND side > 0) OR (y2 <= y AND y < y1 AND side < 0)) % 2 = 1
       AND NOT bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
)
GROUP BY layer, x, y
