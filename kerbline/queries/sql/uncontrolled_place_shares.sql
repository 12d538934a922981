-- uses: uncontrolled_crash_places
SELECT *, 100 * total_crashes / sum(total_crashes) OVER () AS pct,
       min(total_crashes) OVER () AS scale_low, max(total_crashes) OVER () AS scale_high
FROM uncontrolled_crash_places
