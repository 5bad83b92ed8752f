WITH arms AS (SELECT treatment_arm, count(*) AS arm_size FROM ${dim_subject} GROUP BY ALL)
SELECT treatment_arm, ae_preferred_term, severity,
    count(*) AS event_count,
    count(DISTINCT usubjid) AS subjects_affected,
    round((100 * subjects_affected / any_value(arm_size))::DECIMAL(28, 10), 2)::DOUBLE
        AS pct_subjects_affected,
    round(avg(duration_days)::DECIMAL(28, 10), 1)::DOUBLE AS avg_duration_days
FROM ${events_of_subjects} LEFT JOIN arms USING (treatment_arm)
GROUP BY 1, 2, 3
HAVING event_count >= 3
ORDER BY treatment_arm, event_count DESC
