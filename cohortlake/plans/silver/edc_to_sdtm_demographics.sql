SELECT form_id, studyid, 'DM' AS domain,
    studyid || '-' || siteid || '-' || printf('%04d', subject_no) AS usubjid,
    printf('%04d', subject_no) AS subjid,
    siteid,
    CASE gender WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' ELSE 'U' END AS sex,
    arm,
    CASE arm
        WHEN 'PLACEBO' THEN 'PBO'
        WHEN 'TREATMENT_LOW' THEN 'TRT_L'
        WHEN 'TREATMENT_HIGH' THEN 'TRT_H'
        ELSE left(arm, 5)
    END AS armcd
FROM edc_enrollments
