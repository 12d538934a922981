SELECT *
FROM (
    SELECT 'crashes' AS feed, crash_seq AS arrival_seq, crash_date AS event_time,
           crash_record_id AS record_id
    FROM staged_crashes
    UNION ALL
    SELECT 'violations', entry_seq, violation_date, row_id FROM staged_violations
)
WHERE event_time >= '2024-01-10' AND event_time < '2024-02-10'
