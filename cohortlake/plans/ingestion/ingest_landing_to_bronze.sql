SELECT file_id, source_key, file_size_bytes,
    if(reason IS NULL, 'success', 'error') AS status,
    reason, source_system, domain,
    parts[-1] AS filename,
    lower(regexp_extract(parts[-1], '\.([^.]*)$', 1)) AS file_extension,
    CASE WHEN reason IS NULL THEN
        'bronze/' || source_system || '/' || domain
        || strftime(arrival_date, '/year=%Y/month=%m/day=%d/')
    END AS bronze_folder,
    CASE WHEN reason IS NULL THEN 'ing-' || file_id END AS ingestion_id
FROM ${landed_files}
