-- uses: build_datatable
SELECT crash_place, lighting_condition, count(*) AS crashes,
       sum(injuries_total)::BIGINT AS injuries, count(violation_date) AS paired_rows,
       max(crash_date) AS last_crash
FROM build_datatable
WHERE injuries_total >= 1
GROUP BY ALL
