SELECT domain, file_id,
    count(DISTINCT row_id) AS total_records,
    count(DISTINCT rule_name)::INTEGER AS total_checks,
    (total_checks - count(DISTINCT rule_name) FILTER (fails_in_file))::INTEGER AS checks_passed,
    count(DISTINCT rule_name) FILTER (fails_in_file AND severity = 'error')::INTEGER AS errors,
    count(DISTINCT rule_name) FILTER (fails_in_file AND severity = 'warning')::INTEGER AS warnings,
    CASE WHEN errors > 0 THEN 'failed' WHEN warnings > 0 THEN 'passed_with_warnings' ELSE 'passed'
    END AS status
FROM ${rule_outcomes}
GROUP BY domain, file_id
