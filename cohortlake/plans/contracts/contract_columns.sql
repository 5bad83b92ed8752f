-- The named columns of each contract version; of a repeated name, the first.
SELECT DISTINCT ON (contract_id, name) *
FROM (
    SELECT contract_id, unnest(column_specs, max_depth := 2),
        generate_subscripts(column_specs, 1) AS position
    FROM contract_versions
)
WHERE name IS NOT NULL
ORDER BY position
