-- The fingerprint is stated for names and types in plain ASCII.
SELECT contract_id, contract_name, version,
    len(column_specs)::INTEGER AS column_count,
    left(md5(concat('[', array_to_string([
        format('[{}, {}, {}]',
            coalesce(to_json(spec.name)::VARCHAR, 'null'),
            coalesce(to_json(spec.dtype)::VARCHAR, 'null'),
            coalesce(spec.nullable::VARCHAR, 'null'))
        FOR spec IN column_specs], ', '), ']')), 8) AS schema_hash,
    row_number() OVER (PARTITION BY contract_name ORDER BY created_at DESC, contract_id DESC) = 1
        AS is_current,
    (SELECT count(DISTINCT file_id) FROM landing_files f WHERE f.contract_id = c.contract_id)
        AS file_count
FROM contract_versions c
