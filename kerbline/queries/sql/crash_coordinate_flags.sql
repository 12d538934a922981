-- uses: typed_crashes
SELECT crash_seq, x <> 0 AND y <> 0 AS has_coordinates FROM typed_crashes
