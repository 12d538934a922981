SELECT isodow(violation_date) AS weekday_no, dayname(violation_date) AS weekday,
       count(*) AS violation_rows
FROM staged_violations
GROUP BY ALL
