SELECT crash_record_id, crash_seq, crash_date, report_type, injuries_total, prim_contributory_cause,
       latitude, longitude, min(crash_seq) OVER report AS first_seq,
       count(*) OVER report AS versions
FROM staged_crashes
WHERE crash_record_id <> ''
WINDOW report AS (PARTITION BY crash_record_id)
QUALIFY crash_seq = max(crash_seq) OVER report
