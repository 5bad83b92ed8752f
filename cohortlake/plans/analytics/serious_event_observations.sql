-- What the model of serious events is fitted on.
SELECT usubjid, treatment_arm, serious_events > 0 AS had_serious_event,
    list_position(['PLACEBO', 'TREATMENT_LOW', 'TREATMENT_HIGH'], treatment_arm) - 1 AS dose,
    age, sex = 'F' AS is_female
FROM ${subjects_with_events}
WHERE dose IS NOT NULL
