WITH own_means AS (
    SELECT domain, test_code, treatment_arm, usubjid, visit_name, avg(result_value) AS mean
    FROM ${measurements} JOIN ${dim_subject} USING (usubjid)
    WHERE test_code IS NOT NULL AND result_value IS NOT NULL
        AND visit_name IN ('SCREENING', 'BASELINE', 'WEEK 4', 'WEEK 8', 'WEEK 12', 'WEEK 16')
    GROUP BY ALL
)
SELECT domain, test_code, treatment_arm, count(DISTINCT usubjid) AS subject_count,
    avg(mean) FILTER (visit_name = 'SCREENING') AS screening,
    avg(mean) FILTER (visit_name = 'BASELINE') AS baseline,
    avg(mean) FILTER (visit_name = 'WEEK 4') AS week_4,
    avg(mean) FILTER (visit_name = 'WEEK 8') AS week_8,
    avg(mean) FILTER (visit_name = 'WEEK 12') AS week_12,
    avg(mean) FILTER (visit_name = 'WEEK 16') AS week_16
FROM own_means
GROUP BY ALL
