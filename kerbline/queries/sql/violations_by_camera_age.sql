-- uses: camera_days
WITH aged AS (
    SELECT *, (date_r - min(date_r) OVER (PARTITION BY camera_id)) // 28 AS period_no
    FROM camera_days
    QUALIFY min(date_r) OVER (PARTITION BY camera_id) - min(date_r) OVER () >= 7
)
SELECT period_no, count(DISTINCT camera_id) AS cameras, count(*) AS camera_days,
       sum(violations)::BIGINT AS violations, sum(baseline) AS baseline_violations,
       CASE WHEN sum(baseline) > 0 THEN sum(violations) / sum(baseline) END AS ratio
FROM aged
JOIN (SELECT camera_id, avg(violations) AS baseline FROM aged WHERE period_no = 0 GROUP BY ALL)
    USING (camera_id)
GROUP BY period_no
