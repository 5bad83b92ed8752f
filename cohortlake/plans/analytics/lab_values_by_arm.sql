-- The sorted values whose percentiles are estimated.
SELECT treatment_arm, test_code, result_unit, list(result_value ORDER BY result_value) AS results
FROM ${fact_lab_results} JOIN ${dim_subject} USING (usubjid)
WHERE test_code IS NOT NULL AND result_value IS NOT NULL
GROUP BY ALL
