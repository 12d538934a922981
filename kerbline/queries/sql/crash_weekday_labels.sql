SELECT crash_seq, rpad(dayname(crash_date), 9, ' ') AS weekday FROM staged_crashes
