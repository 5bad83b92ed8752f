WITH pairs AS (
    SELECT treatment_arm, test_code,
        avg(result_value) FILTER (visit_name = 'BASELINE') AS baseline,
        avg(result_value) FILTER (visit_name = 'END OF TREATMENT') AS endpoint
    FROM ${fact_vital_signs} JOIN ${dim_subject} USING (usubjid)
    WHERE test_code IN ('SYSBP', 'DIABP') AND visit_name IN ('BASELINE', 'END OF TREATMENT')
    GROUP BY usubjid, treatment_arm, test_code
    HAVING count(DISTINCT visit_name) = 2
)
SELECT treatment_arm, test_code, count(*) AS subject_count,
    round(avg(baseline)::DECIMAL(28, 10), 1)::DOUBLE AS avg_baseline,
    round(avg(endpoint)::DECIMAL(28, 10), 1)::DOUBLE AS avg_endpoint,
    round(avg(endpoint - baseline)::DECIMAL(28, 10), 1)::DOUBLE AS avg_change,
    round(avg(100 * (endpoint / nullif(baseline, 0) - 1))::DECIMAL(28, 10), 1)::DOUBLE
        AS pct_change
FROM pairs
GROUP BY ALL
ORDER BY treatment_arm, test_code
