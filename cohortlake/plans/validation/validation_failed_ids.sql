SELECT rule_name,
    row_number() OVER (PARTITION BY rule_name ORDER BY row_id)::INTEGER AS list_position,
    row_id, usubjid,
    count(*) OVER (PARTITION BY rule_name) AS records_failed
FROM ${rule_outcomes}
WHERE fails_in_table
QUALIFY list_position <= 100
