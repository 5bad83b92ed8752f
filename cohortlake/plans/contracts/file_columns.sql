-- The named columns of each delivered file; of a repeated name, the first.
SELECT DISTINCT ON (file_id, name) file_id, name, dtype
FROM (
    SELECT file_id, unnest(file_schema, recursive := true),
        generate_subscripts(file_schema, 1) AS position
    FROM landing_files
)
WHERE name IS NOT NULL
ORDER BY position
