SELECT message_id, run_id IS NOT NULL AS is_valid, run_id,
    document ->> '$.job.namespace' AS job_namespace,
    job_name, event_type, event_time,
    if(is_valid, coalesce(json_array_length(document, '$.inputs'), 0), NULL)::INTEGER
        AS input_count,
    if(is_valid, coalesce(json_array_length(document, '$.outputs'), 0), NULL)::INTEGER
        AS output_count,
    try_cast(document ->> '$.run.facets.progress.percentComplete' AS DOUBLE) AS percent_complete
FROM (SELECT DISTINCT message_id FROM run_events)
LEFT JOIN ${valid_run_messages} USING (message_id)
