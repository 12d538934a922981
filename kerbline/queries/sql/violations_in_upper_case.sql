SELECT *
FROM staged_violations AS v(
    ENTRY_SEQ, LOAD_DATE, ROW_ID, GUID, META1, CREATED_AT, META2, UPDATED_AT, META3, META4, ADDRESS,
    CAMERA_ID, VIOLATION_DATE, VIOLATIONS, X_COORDINATE, Y_COORDINATE, LATITUDE, LONGITUDE,
    LOCATION)
