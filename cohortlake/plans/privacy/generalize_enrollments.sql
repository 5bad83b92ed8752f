WITH forms AS (
    SELECT *,
        try_cast(regexp_extract(left(birth_date, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS born,
        try_cast(regexp_extract(left(consent_date, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS consented
    FROM edc_enrollments
)
SELECT form_id, forms.studyid, arm,
    CASE WHEN born <= consented THEN
        year(consented) - year(born) - (strftime(consented, '%m%d') < strftime(born, '%m%d'))::INT
    END::INTEGER AS age_at_consent,
    region
FROM forms LEFT JOIN study_sites USING (siteid)
