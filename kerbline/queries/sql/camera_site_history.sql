-- uses: typed_violations
SELECT camera_id, stay_no, any_value(y) AS latitude, any_value(x) AS longitude,
       first(address ORDER BY violation_date, entry_seq) AS address, min(date_r) AS valid_from,
       lead(min(date_r)) OVER (PARTITION BY camera_id ORDER BY stay_no) AS valid_to,
       count(*) AS row_count
FROM (
    SELECT *, count(*) FILTER (moved) OVER (
                  PARTITION BY camera_id ORDER BY violation_date, entry_seq) AS stay_no
    FROM (
        SELECT *, [x, y] IS DISTINCT FROM lag([x, y]) OVER (
                      PARTITION BY camera_id ORDER BY violation_date, entry_seq) AS moved
        FROM typed_violations
        WHERE positioned AND camera_id <> ''
    )
)
GROUP BY camera_id, stay_no
