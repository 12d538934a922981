-- uses: build_datatable
SELECT *, date_r IN (
    SELECT date_r FROM typed_crashes WHERE load_date >= '2024-07-01' AND date_r IS NOT NULL
    UNION
    SELECT date_r FROM typed_violations WHERE load_date >= '2024-07-01'
) AS refreshed
FROM build_datatable
