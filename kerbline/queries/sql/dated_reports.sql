SELECT crash_seq, crash_record_id, crash_date
FROM staged_crashes
WHERE crash_record_id IS NOT NULL AND crash_date IS NOT NULL
