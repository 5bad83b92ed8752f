SELECT studyid, domain,
    count(*) AS records,
    count(*) FILTER (NOT is_rejected) AS passed,
    count(failed_rules) FILTER (NOT is_rejected) AS passed_with_warnings,
    count(*) FILTER (is_rejected) AS failed,
    round((100 * passed / records)::DECIMAL(28, 10), 1)::DOUBLE AS pass_rate_pct,
    CASE
        WHEN failed > 0 THEN 'failed'
        WHEN passed_with_warnings > 0 THEN 'passed_with_warnings'
        ELSE 'passed'
    END AS status
FROM ${screened_rows}
GROUP BY studyid, domain
