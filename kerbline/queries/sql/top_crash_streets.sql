SELECT row_number() OVER (ORDER BY count(*) DESC, street_name) AS row_no, street_name,
       count(*) AS total_crashes
FROM staged_crashes
GROUP BY street_name
QUALIFY row_no <= 5
