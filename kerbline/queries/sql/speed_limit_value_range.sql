-- uses: avg_speed_limit_by_weekday
SELECT min(avg_speed_limit) - 5 AS range_low, max(avg_speed_limit) + 5 AS range_high
FROM avg_speed_limit_by_weekday
