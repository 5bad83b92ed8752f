SELECT body_system,
    count(*) FILTER (treatment_arm = 'PLACEBO') AS placebo_events,
    count(*) FILTER (treatment_arm = 'TREATMENT_LOW') AS low_events,
    count(*) FILTER (treatment_arm = 'TREATMENT_HIGH') AS high_events,
    count(*) - placebo_events - low_events - high_events AS other_events,
    count(*) AS total_events,
    count(DISTINCT usubjid) AS subjects_affected
FROM ${serious_event_listing}
GROUP BY body_system
