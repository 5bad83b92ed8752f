SELECT row_id, usubjid, aeseq, site_id,
    try_cast(regexp_extract(left(aestdtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS start_date,
    enrollment_date,
    (enrollment_date - start_date)::INTEGER AS days_early
FROM raw_ae JOIN ${dim_subject} USING (usubjid)
WHERE start_date < enrollment_date
