SELECT first_value(row_id) OVER (PARTITION BY usubjid ORDER BY ingested_at, row_id) AS subject_key,
    usubjid, studyid AS study_id, subjid AS subject_id, siteid AS site_id, age::INTEGER AS age,
    upper(sex) AS sex, upper(race) AS race, ethnic AS ethnicity, country,
    arm AS treatment_arm, armcd AS treatment_arm_code,
    try_cast(regexp_extract(left(rfstdtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS enrollment_date,
    try_cast(regexp_extract(left(rfendtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS end_date
FROM raw_dm
WHERE usubjid IS NOT NULL AND age BETWEEN 0 AND 120 AND upper(sex) IN ('M', 'F', 'U')
QUALIFY row_number() OVER (PARTITION BY usubjid ORDER BY ingested_at DESC, row_id DESC) = 1
