WITH checked(domain, no_id, no_first, no_second, no_third, is_complete) AS (
    SELECT 'Demographics (DM)', usubjid ISNULL, age ISNULL, sex ISNULL, treatment_arm ISNULL,
        treatment_arm NOTNULL
    FROM ${dim_subject}
    UNION ALL
    SELECT 'Adverse Events (AE)', usubjid ISNULL, ae_term ISNULL, severity ISNULL,
        start_date ISNULL, severity NOTNULL
    FROM ${fact_adverse_events}
    UNION ALL
    SELECT if(domain = 'VS', 'Vital Signs (VS)', 'Lab Results (LB)'), usubjid ISNULL,
        test_code ISNULL, result_value ISNULL, measured_on ISNULL, result_value NOTNULL
    FROM ${measurements}
)
SELECT domain, count(no_id) AS total_records,
    sum(no_id::INTEGER)::BIGINT AS null_usubjid,
    sum(no_first::INTEGER)::BIGINT AS null_age,
    sum(no_second::INTEGER)::BIGINT AS null_sex,
    sum(no_third::INTEGER)::BIGINT AS null_arm,
    round((100 * avg(is_complete::INTEGER))::DECIMAL(28, 10), 1)::DOUBLE AS completeness_pct
FROM unnest(['Demographics (DM)', 'Adverse Events (AE)', 'Vital Signs (VS)', 'Lab Results (LB)'])
    AS titles(domain)
LEFT JOIN checked USING (domain)
GROUP BY domain
