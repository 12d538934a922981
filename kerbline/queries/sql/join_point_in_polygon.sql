-- uses: placed_crashes
SELECT crash_seq, x AS longitude, y AS latitude, poly_seq, place AS crash_place FROM placed_crashes
