WITH subjects AS (SELECT usubjid, subject_key FROM ${dim_subject})
SELECT row_id, row_id AS ae_key, subject_key, subject_key IS NOT NULL AS has_subject, usubjid,
    aeseq AS ae_sequence, aeterm AS ae_term, aedecod AS ae_preferred_term, aebodsys AS body_system,
    aesev AS severity, aeser AS is_serious, aerel AS relationship, aeout AS outcome,
    try_cast(regexp_extract(left(aestdtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS start_date,
    try_cast(regexp_extract(left(aeendtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS end_date,
    (end_date - start_date)::INTEGER AS duration_days
FROM ${silver_adverse_events}
LEFT JOIN subjects USING (usubjid)
