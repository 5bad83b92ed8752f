SELECT run_id,
    last(job_name ORDER BY event_time, message_id) AS job_name,
    last(event_type ORDER BY event_time, message_id) AS state,
    count(*) AS event_count,
    min(event_time) FILTER (event_type = 'START') AS started_at,
    if(state IN ('COMPLETE', 'ABORT', 'FAIL'), max(event_time), NULL) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    try_cast(last(document ->> '$.run.facets.processingStats.rowsRead'
        ORDER BY event_time, message_id) FILTER (event_type = 'COMPLETE') AS BIGINT) AS rows_read,
    try_cast(last(document ->> '$.run.facets.processingStats.rowsWritten'
        ORDER BY event_time, message_id) FILTER (event_type = 'COMPLETE') AS BIGINT)
        AS rows_written,
    last(document ->> '$.run.facets.errorMessage.message'
        ORDER BY event_time, message_id) FILTER (event_type = 'FAIL') AS error_message
FROM ${valid_run_messages}
GROUP BY run_id
