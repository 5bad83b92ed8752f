WITH visits AS (
    SELECT usubjid, test_code, visit_name, treatment_arm,
        count(*) AS reading_count, avg(result_value) AS mean_value
    FROM ${fact_vital_signs} JOIN ${dim_subject} USING (usubjid)
    WHERE test_code IS NOT NULL AND visit_name IS NOT NULL AND result_value IS NOT NULL
    GROUP BY ALL
)
SELECT visits.*, baselines.mean_value AS baseline_value,
    round((visits.mean_value - baseline_value)::DECIMAL(28, 10), 6)::DOUBLE AS change_from_baseline
FROM visits
LEFT JOIN (SELECT * FROM visits WHERE visit_name = 'BASELINE') baselines USING (usubjid, test_code)
