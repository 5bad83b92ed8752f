SELECT site_id, treatment_arm, count(*) AS subject_count,
    round(avg(age)::DECIMAL(28, 10), 1)::DOUBLE AS avg_age,
    min(age) AS min_age, max(age) AS max_age,
    count(*) FILTER (sex = 'M') AS male_count,
    count(*) FILTER (sex = 'F') AS female_count,
    min(enrollment_date) AS first_enrollment,
    max(enrollment_date) AS last_enrollment
FROM ${dim_subject}
GROUP BY site_id, treatment_arm
ORDER BY site_id, treatment_arm
