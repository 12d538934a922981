SELECT crash_record_id, crash_seq, crash_date, report_type, injuries_total,
       if(load_date < '2024-01-01', 1, 2)::BIGINT AS batch_no
FROM staged_crashes
WHERE crash_record_id <> ''
QUALIFY row_number() OVER (PARTITION BY crash_record_id ORDER BY batch_no, crash_seq) = 1
