WITH files AS ${files_under_contract},
cells AS (
    SELECT domain, file_id,
        [
            NOT nullable AND is_missing,
            is_unique AND row_number() OVER (
                PARTITION BY domain, file_id, column_name, if(is_missing, NULL, value)) > 1,
            is_text AND len(allowed_values) > 0 AND NOT list_contains(allowed_values, value),
            number < min_value AND NOT isnan(min_value),
            number > max_value
        ] AS checks
    FROM (SELECT *, column_name AS name FROM ${sent_cells})
    JOIN files USING (file_id)
    JOIN ${contract_columns} USING (contract_id, name)
    SEMI JOIN ${file_columns} USING (file_id, name)
), failures AS (
    SELECT domain, file_id, count(*) FILTER (fails) AS failed
    FROM (SELECT domain, file_id, unnest(checks) AS fails FROM cells)
    GROUP BY domain, file_id
), drift AS (
    SELECT file_id, count(*) AS changes, count(*) FILTER (is_breaking) AS breaking
    FROM ${schema_drift}
    GROUP BY file_id
), sizes AS (
    SELECT domain, file_id, count(*) AS total_records
    FROM ${bronze_rows}
    WHERE domain <> 'CM'
    GROUP BY domain, file_id
)
SELECT domain, file_id, contract_id,
    coalesce(changes, 0) AS schema_changes,
    coalesce(breaking, 0) AS breaking_changes,
    total_records,
    coalesce(failed, 0) AS failed_records,
    CASE
        WHEN breaking > 0 OR 20 * failed > total_records THEN 'quarantine'
        WHEN changes > 0 OR failed > 0 THEN 'alert'
        ELSE 'accept'
    END AS action,
    action <> 'quarantine' AS is_valid
FROM sizes
JOIN files USING (file_id)
LEFT JOIN drift USING (file_id)
LEFT JOIN failures USING (domain, file_id)
