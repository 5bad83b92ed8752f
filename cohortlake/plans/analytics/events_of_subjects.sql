-- The adverse events of enrolled subjects, with each subject's site and arm.
SELECT events.*, site_id, treatment_arm
FROM ${fact_adverse_events} events JOIN ${dim_subject} USING (usubjid)
