SELECT row_id, usubjid, site_id, treatment_arm, test_code, test_name, result_value, result_unit,
    normal_range_low, normal_range_high, normal_range_indicator, visit_name, collection_date,
    round((100 * CASE normal_range_indicator
        WHEN 'HIGH' THEN result_value / nullif(normal_range_high, 0) - 1
        ELSE 1 - result_value / nullif(normal_range_low, 0)
    END)::DECIMAL(28, 10), 1)::DOUBLE AS pct_outside_range
FROM ${fact_lab_results} JOIN ${dim_subject} USING (usubjid)
WHERE normal_range_indicator IN ('HIGH', 'LOW')
ORDER BY abs(pct_outside_range) DESC NULLS LAST, row_id
LIMIT 100
