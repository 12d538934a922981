SELECT crash_seq, crash_date FROM staged_crashes WHERE traffic_control_device = 'NO CONTROLS'
