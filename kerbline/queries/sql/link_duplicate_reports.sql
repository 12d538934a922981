WITH RECURSIVE links AS (
    SELECT a.crash_seq AS a, b.crash_seq AS b
    FROM staged_crashes a JOIN staged_crashes b USING (crash_record_id)
    WHERE crash_record_id <> ''
    UNION
    SELECT a.crash_seq, b.crash_seq
    FROM staged_crashes a
    JOIN staged_crashes b USING (crash_date, street_no, street_direction, street_name)
    WHERE street_no <> '' AND street_direction <> '' AND street_name <> ''
), reach AS (
    SELECT crash_seq, crash_seq AS other FROM staged_crashes
    UNION
    SELECT crash_seq, b FROM reach JOIN links ON a = other
)
SELECT crash_seq, min(other) AS incident_seq, count(*) AS incident_rows FROM reach GROUP BY ALL
