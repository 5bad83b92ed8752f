WITH per_subject AS (
    SELECT treatment_arm, ae_preferred_term, severity, usubjid, count(*) AS events
    FROM ${events_of_subjects}
    GROUP BY ALL
)
SELECT * EXCLUDE (usubjid, events), sum(events)::BIGINT AS event_count,
    count(*) AS subjects_affected
FROM per_subject
GROUP BY ALL
ORDER BY event_count DESC
