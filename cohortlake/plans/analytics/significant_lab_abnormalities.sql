WITH labs AS (
    SELECT *, avg(result_value) FILTER (visit_name = 'BASELINE')
        OVER (PARTITION BY usubjid, test_code) AS baseline
    FROM ${fact_lab_results}
), findings AS (
    SELECT DISTINCT usubjid, true AS is_affected,
        CASE
            WHEN test_code = 'ALT' AND normal_range_high > 0
                AND result_value >= 3 * normal_range_high + 1e-9 THEN 'ALT > 3x ULN'
            WHEN test_code = 'CREAT' AND baseline > 0
                AND result_value >= 1.5 * baseline + 1e-9 THEN 'CREAT > 1.5x baseline'
            WHEN test_code = 'HGB' AND result_value <= 10 - 1e-9 THEN 'HGB < 10'
        END AS criterion
    FROM labs
), candidates AS (
    SELECT *, unnest(['ALT > 3x ULN', 'CREAT > 1.5x baseline', 'HGB < 10']) AS criterion
    FROM ${dim_subject}
)
SELECT criterion, treatment_arm, count(*) AS arm_subjects,
    count(is_affected) AS subjects_affected,
    round((100 * subjects_affected / arm_subjects)::DECIMAL(28, 10), 1)::DOUBLE AS pct_affected
FROM candidates LEFT JOIN findings USING (usubjid, criterion)
GROUP BY criterion, treatment_arm
