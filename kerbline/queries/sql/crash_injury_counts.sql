-- uses: numbers
SELECT crash_seq, injuries_total, coalesce(whole, 0) AS injuries
FROM staged_crashes LEFT JOIN numbers ON text = injuries_total
