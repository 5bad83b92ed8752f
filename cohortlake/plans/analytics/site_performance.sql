SELECT DISTINCT site_id, country,
    count(*) OVER site AS enrolled_subjects,
    round((30 * enrolled_subjects / nullif(
        max(enrollment_date) OVER site - min(enrollment_date) OVER site, 0
    ))::DECIMAL(28, 10), 2)::DOUBLE AS subjects_per_month,
    count(*) FILTER (events > 0) OVER site AS subjects_with_ae,
    (sum(serious_events) OVER site)::BIGINT AS serious_ae_count,
    round((100 * count(end_date) OVER site / enrolled_subjects)::DECIMAL(28, 10), 1)::DOUBLE
        AS completed_subjects_pct,
    round((
        100 * sum(if(end_date IS NULL, 0, greatest(events, 1))) OVER site / enrolled_subjects
    )::DECIMAL(28, 10), 1)::DOUBLE AS completion_rate_pct
FROM ${subjects_with_events}
WHERE site_id IS NOT NULL
WINDOW site AS (PARTITION BY site_id)
ORDER BY enrolled_subjects DESC
