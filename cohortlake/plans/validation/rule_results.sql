-- The result of every built-in rule over its whole table.
SELECT rule_name, rules.severity, description,
    count(row_id) AS records_checked,
    count(*) FILTER (fails_in_table) AS records_failed,
    round((100 * records_failed / greatest(records_checked, 1))::DECIMAL(28, 10), 2)::DOUBLE
        AS failure_percentage,
    records_failed = 0 AS passed
FROM ${rule_list} rules
LEFT JOIN ${rule_outcomes} USING (rule_name)
GROUP BY rule_name, rules.severity, description
