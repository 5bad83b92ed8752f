SELECT treatment_arm, test_code, test_name, visit_name, visit_number,
    count(*) AS measurement_count,
    round(avg(result_value)::DECIMAL(28, 10), 2)::DOUBLE AS avg_value,
    round(stddev_samp(result_value)::DECIMAL(28, 10), 2)::DOUBLE AS std_dev,
    min(result_value) AS min_value, max(result_value) AS max_value,
    count(*) FILTER (normal_range_indicator = 'HIGH') AS high_count,
    count(*) FILTER (normal_range_indicator = 'LOW') AS low_count
FROM ${fact_vital_signs} JOIN ${dim_subject} USING (usubjid)
WHERE test_code IN ('SYSBP', 'DIABP', 'HR')
GROUP BY ALL
ORDER BY treatment_arm, test_code, visit_number
