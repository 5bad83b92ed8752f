SELECT row_id, usubjid, site_id, treatment_arm, ae_term, ae_preferred_term, body_system, severity,
    relationship, outcome, start_date, end_date, duration_days
FROM ${events_of_subjects}
WHERE is_serious = 'Y'
ORDER BY start_date DESC NULLS LAST
