-- Vital-sign and lab facts by their common columns.
SELECT 'VS' AS domain, usubjid, test_code, result_value, normal_range_indicator, visit_number,
    visit_name, measurement_date AS measured_on
FROM ${fact_vital_signs}
UNION ALL
SELECT 'LB', usubjid, test_code, result_value, normal_range_indicator, visit_number,
    visit_name, collection_date
FROM ${fact_lab_results}
