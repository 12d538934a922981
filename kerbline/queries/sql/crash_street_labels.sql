SELECT crash_seq, trim(street_name, ' ' || chr(160)) AS street FROM staged_crashes
