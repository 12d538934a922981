-- Every text in a numeric field that is a number, as a double and truncated to an integer.
SELECT text, number, try_cast(trunc(number) AS BIGINT) AS whole
FROM (
    SELECT DISTINCT text, try_cast(trim(text, ' ') AS DOUBLE) AS number
    FROM (
        SELECT unnest([injuries_total, crash_hour, crash_day_of_week, crash_month,
                       latitude, longitude]) AS text
        FROM staged_crashes
        UNION ALL
        SELECT unnest([violations, latitude, longitude]) FROM staged_violations
    )
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
)
WHERE isfinite(number)
