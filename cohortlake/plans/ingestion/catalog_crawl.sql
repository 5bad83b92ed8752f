WITH files AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_system, domain ORDER BY event_time DESC, file_id DESC) AS age
    FROM ${landed_files}
    WHERE file_schema IS NOT NULL
)
SELECT source_system, domain, name AS column_name,
    first(dtype ORDER BY age) AS dtype,
    count(DISTINCT dtype) AS dtype_count,
    count(*) AS file_count,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    min(age) > 1 AS is_missing
FROM files JOIN ${file_columns} USING (file_id)
GROUP BY source_system, domain, name
