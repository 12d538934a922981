SELECT row_number() OVER (
           ORDER BY count(*) DESC, street_no, street_direction, street_name) AS row_no,
       street_no, street_direction, street_name, count(*) AS crashes,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM staged_crashes
WHERE street_no <> '' AND street_direction <> '' AND street_name <> ''
GROUP BY street_no, street_direction, street_name
QUALIFY row_no <= 20
