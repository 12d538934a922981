-- uses: placed_crashes
SELECT row_number() OVER (ORDER BY count(*) DESC, place) AS row_no, place, count(*) AS total_crashes
FROM (
    SELECT * FROM placed_crashes
    WHERE crash_record_id <> ''
    QUALIFY crash_seq = max(crash_seq) OVER (PARTITION BY crash_record_id)
)
WHERE crash_date >= '2023-01-01' AND place IS NOT NULL
GROUP BY place
QUALIFY row_no <= 5
