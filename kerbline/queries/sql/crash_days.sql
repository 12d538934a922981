SELECT crash_seq, crash_date::DATE AS date_r FROM staged_crashes
