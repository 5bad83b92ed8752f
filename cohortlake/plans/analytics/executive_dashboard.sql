WITH subjects AS ${dim_subject}, events AS ${silver_adverse_events}
SELECT count(*) AS total_enrolled,
    count(DISTINCT site_id) AS active_sites,
    (SELECT count(*) FROM events) AS total_aes,
    (SELECT count(*) FROM events WHERE aeser = 'Y') AS total_saes,
    (SELECT count(DISTINCT usubjid) FROM events WHERE aeser = 'Y') AS subjects_with_sae,
    (SELECT count(usubjid) FROM raw_vs) AS total_vital_signs,
    (SELECT count(usubjid) FROM raw_lb) AS total_lab_results,
    count(*) FILTER (treatment_arm = 'PLACEBO') AS placebo_count,
    count(*) FILTER (treatment_arm = 'TREATMENT_LOW') AS treatment_low_count,
    count(*) FILTER (treatment_arm = 'TREATMENT_HIGH') AS treatment_high_count
FROM subjects
