WITH versions AS (
    SELECT contract_id, compatibility_mode AS mode,
        lag(contract_id) OVER (PARTITION BY contract_name ORDER BY created_at, contract_id)
            AS earlier_id
    FROM contract_versions
    QUALIFY earlier_id IS NOT NULL
), specs AS (
    SELECT contract_id AS spec_id, name, dtype, nullable,
        MAP {
            'is_unique': if(is_unique, 'true', NULL),
            'allowed_values': if(len(allowed_values) > 0, to_json(
                list_sort(list_distinct([[term] FOR term IN allowed_values])))::VARCHAR, NULL),
            'min_value': (min_value + 0.0)::VARCHAR,
            'max_value': (max_value + 0.0)::VARCHAR,
            'pattern': nullif(pattern, '')
        } AS settings
    FROM ${contract_columns}
),
older AS (SELECT * FROM versions JOIN specs ON spec_id = earlier_id),
newer AS (SELECT * FROM versions JOIN specs ON spec_id = contract_id),
kept AS (SELECT contract_id, name, older, newer FROM older JOIN newer USING (contract_id, name)),
constraints AS (
    SELECT contract_id, name, setting,
        older.settings[setting] AS was, newer.settings[setting] AS became
    FROM (SELECT *, unnest(map_keys(newer.settings)) AS setting FROM kept)
    WHERE was IS DISTINCT FROM became
)
SELECT contract_id, name AS column_name, 'dtype' AS setting, 'column_added' AS change_type,
    mode = 'forward' AS is_breaking
FROM newer ANTI JOIN older USING (contract_id, name)
UNION ALL
SELECT contract_id, name, 'dtype', 'column_removed', mode IN ('backward', 'full')
FROM older ANTI JOIN newer USING (contract_id, name)
UNION ALL
SELECT contract_id, name, 'dtype', 'type_changed',
    (older.dtype = 'float64' AND newer.dtype = 'int64') IS NOT TRUE
FROM kept WHERE older.dtype IS DISTINCT FROM newer.dtype
UNION ALL
SELECT contract_id, name, 'nullable', 'nullable_changed', NULL
FROM kept WHERE older.nullable IS DISTINCT FROM newer.nullable
UNION ALL
SELECT contract_id, name, setting, 'constraint_added', NULL FROM constraints WHERE became NOTNULL
UNION ALL
SELECT contract_id, name, setting, 'constraint_removed', NULL FROM constraints WHERE was NOTNULL
