SELECT row_id, row_id AS vs_key, subject_key, subject_key IS NOT NULL AS has_subject, usubjid,
    vstestcd AS test_code, vstest AS test_name, vsstresn AS result_value, vsstresu AS result_unit,
    vsnrind AS normal_range_indicator, visitnum AS visit_number, visit AS visit_name,
    try_cast(regexp_extract(left(vsdtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS measurement_date
FROM ${silver_vital_signs}
LEFT JOIN ${dim_subject} USING (usubjid)
