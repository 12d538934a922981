SELECT crash_seq, crash_record_id, crash_date FROM staged_crashes WHERE crash_date >= '2023-01-01'
