SELECT crash_seq, crash_date::DATE AS crash_date,
       date_police_notified::DATE AS date_police_notified,
       posted_speed_limit::DOUBLE AS posted_speed_limit
FROM staged_crashes
