SELECT site_id, treatment_arm, count(*) AS subject_count,
    avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age
FROM ${dim_subject}
GROUP BY site_id, treatment_arm
