-- What the model of systolic pressure is fitted on.
SELECT list_position(['PLACEBO', 'TREATMENT_LOW', 'TREATMENT_HIGH'], treatment_arm) - 1 AS dose,
    avg(result_value) FILTER (visit_name = 'BASELINE') AS baseline,
    age,
    avg(result_value) FILTER (visit_name = 'END OF TREATMENT') - baseline AS change
FROM ${fact_vital_signs} JOIN ${dim_subject} USING (usubjid)
WHERE test_code = 'SYSBP' AND result_value BETWEEN 50 AND 250
GROUP BY usubjid, treatment_arm, age
HAVING dose IS NOT NULL AND change IS NOT NULL
