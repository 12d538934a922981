SELECT entry_seq, row_id AS load_key, violation_date::DATE AS date_r,
       NULL::VARCHAR AS violation_place
FROM staged_violations
