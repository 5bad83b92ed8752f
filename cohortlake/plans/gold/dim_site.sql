SELECT min(subject_key) AS site_key, site_id, subjects.country, any_value(region) AS region,
    count(*) OVER (PARTITION BY site_id) > 1 AS country_conflict
FROM ${dim_subject} subjects
LEFT JOIN study_sites ON siteid = site_id
GROUP BY site_id, subjects.country
