WITH files AS ${files_under_contract},
sent AS (
    SELECT *,
        CASE
            WHEN contains(dtype, 'int') THEN 'int64'
            WHEN contains(dtype, 'float') THEN 'float64'
            WHEN contains(dtype, 'object') OR contains(dtype, 'string') THEN 'string'
            WHEN contains(dtype, 'datetime') THEN 'datetime64'
            WHEN contains(dtype, 'bool') THEN 'boolean'
            ELSE dtype
        END AS normalised
    FROM files JOIN ${file_columns} USING (file_id)
), agreed AS (
    SELECT * FROM files JOIN ${contract_columns} USING (contract_id)
)
SELECT file_id, name AS column_name, contract_id, 'column_added' AS change_type,
    NULL::VARCHAR AS old_value, dtype AS new_value, compatibility_mode = 'forward' AS is_breaking
FROM sent ANTI JOIN agreed USING (file_id, name)
UNION ALL
SELECT file_id, name, contract_id, 'column_removed', dtype, NULL,
    compatibility_mode IN ('backward', 'full')
FROM agreed ANTI JOIN sent USING (file_id, name)
UNION ALL
SELECT file_id, name, agreed.contract_id, 'type_changed', agreed.dtype, normalised, true
FROM agreed JOIN sent USING (file_id, name)
WHERE normalised <> agreed.dtype AND NOT (normalised = 'int64' AND agreed.dtype = 'float64')
