WITH visits AS (
    SELECT usubjid, visit_number, count(*) AS record_count, min(measured_on) AS visit_date,
        (visit_date - any_value(enrollment_date) + 1)::INTEGER AS study_day,
        (visit_date - lag(visit_date) OVER (PARTITION BY usubjid ORDER BY visit_number))::INTEGER
            AS days_since_previous
    FROM ${measurements} JOIN ${dim_subject} USING (usubjid)
    WHERE visit_number IS NOT NULL AND measured_on IS NOT NULL
    GROUP BY usubjid, visit_number
)
SELECT *,
    sum(coalesce(days_since_previous, 0)) OVER (PARTITION BY usubjid ORDER BY visit_number)::INTEGER
        AS days_since_first
FROM visits
