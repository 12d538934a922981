-- uses: typed_crashes
SELECT crash_seq, x AS longitude, y AS latitude FROM typed_crashes
