-- Each landed file once, with its decoded key and the reason to refuse it.
WITH decoded AS (
    SELECT DISTINCT ON (file_id) *,
        url_decode(replace(
            regexp_replace(replace(object_key, '%', '%25'), '%25([0-9A-Fa-f]{2})', '%\1', 'g'),
            '+', ' ')) AS source_key,
        coalesce(size_bytes, 0) AS file_size_bytes
    FROM landing_files
)
SELECT *,
    string_split(source_key, '/') AS parts,
    if(len(parts) >= 4 AND parts[1] = 'landing', parts[2], 'unknown') AS source_system,
    if(len(parts) >= 4 AND parts[1] = 'landing', parts[3], 'unknown') AS domain,
    timezone('UTC', event_time)::DATE AS arrival_date,
    CASE
        WHEN file_size_bytes > 5368709120 THEN 'File too large'
        WHEN file_size_bytes = 0 THEN 'Empty file'
        WHEN NOT regexp_matches(lower(source_key), '\.(csv|parquet|json|xml)$')
            THEN 'Invalid file type'
        WHEN head_status IS DISTINCT FROM 200 THEN 'Cannot access file'
    END AS reason
FROM decoded
