SELECT row_id, row_id AS lb_key, subject_key, subject_key IS NOT NULL AS has_subject, usubjid,
    lbtestcd AS test_code, lbtest AS test_name, lbstresn AS result_value, lbstresu AS result_unit,
    lbnrind AS normal_range_indicator, lbornrlo AS normal_range_low, lbornrhi AS normal_range_high,
    visitnum AS visit_number, visit AS visit_name,
    try_cast(regexp_extract(left(lbdtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS collection_date
FROM ${silver_lab_results}
LEFT JOIN ${dim_subject} USING (usubjid)
