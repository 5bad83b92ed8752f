SELECT 'dim_subject' AS table_name, count(*) AS row_count, 0::BIGINT AS rows_without_subject
FROM ${dim_subject}
UNION ALL
SELECT 'dim_site', count(*), 0 FROM ${dim_site}
UNION ALL
SELECT 'summary_subjects_by_site', count(*), 0 FROM ${summary_subjects_by_site}
UNION ALL
SELECT 'fact_adverse_events', count(*), count(*) - count(subject_key) FROM ${fact_adverse_events}
UNION ALL
SELECT 'fact_vital_signs', count(*), count(*) - count(subject_key) FROM ${fact_vital_signs}
UNION ALL
SELECT 'fact_lab_results', count(*), count(*) - count(subject_key) FROM ${fact_lab_results}
