-- Each valid run message once, with its parsed payload.
WITH documents AS MATERIALIZED (
    SELECT DISTINCT message_id, try_cast(payload AS JSON) AS document FROM run_events
)
SELECT message_id, document,
    document ->> '$.run.runId' AS run_id,
    document ->> '$.job.name' AS job_name,
    document ->> '$.eventType' AS event_type,
    try_cast(regexp_extract(document ->> '$.eventTime', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ) AS event_time
FROM documents
WHERE json_type(document, '$.run.runId') = 'VARCHAR'
    AND json_type(document, '$.job.name') = 'VARCHAR'
    AND event_type IN ('START', 'RUNNING', 'COMPLETE', 'ABORT', 'FAIL')
    AND event_time IS NOT NULL
