-- uses: placed_crashes
SELECT place, row_number() OVER (
           PARTITION BY place ORDER BY crashes DESC, street, street_direction, block_no) AS row_no,
       street, street_direction, block_no, crashes
FROM (
    SELECT place, upper(trim(street_name, ' ' || chr(160))) AS street,
           coalesce(street_direction, '') AS street_direction,
           try_cast(street_no AS BIGINT) // 100 * 100 AS block_no, count(*) AS crashes
    FROM placed_crashes
    WHERE place IS NOT NULL AND regexp_full_match(street_no, '[0-9]{1,9}')
    GROUP BY 1, 2, 3, 4
)
WHERE street <> ''
QUALIFY row_no <= 5
