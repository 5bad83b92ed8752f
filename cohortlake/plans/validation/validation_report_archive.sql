WITH listed AS (
    SELECT domain, file_id, rule_name, row_id, usubjid,
        count(*) OVER (PARTITION BY rule_name, file_id) AS records_failed,
        row_number() OVER (PARTITION BY rule_name, file_id ORDER BY row_id)::INTEGER AS list_position
    FROM ${rule_outcomes}
    WHERE fails_in_file
    QUALIFY list_position <= 100
)
SELECT domain, file_id, status, rule_name, coalesce(records_failed, 0) AS records_failed,
    list_position, row_id, usubjid
FROM ${validation_report_run} LEFT JOIN listed USING (domain, file_id)
