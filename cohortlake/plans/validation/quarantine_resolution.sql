WITH screened AS MATERIALIZED (FROM ${screened_rows})
SELECT held.domain, held.row_id, held.usubjid, held.failed_rules, source_system, source_key,
    CASE
        WHEN later.row_id IS NOT NULL THEN 'resolved'
        WHEN held.usubjid IS NULL OR (held.domain <> 'DM' AND held.sequence_number IS NULL)
            THEN 'unidentified'
        ELSE 'open'
    END AS state,
    later.row_id AS resolved_by_row_id,
    (epoch_us(later.ingested_at) - epoch_us(held.ingested_at)) // 1000000 AS wait_seconds
FROM screened held
LEFT JOIN screened later ON later.domain = held.domain AND later.usubjid = held.usubjid
    AND (held.domain = 'DM' OR later.sequence_number = held.sequence_number)
    AND NOT later.is_rejected
    AND (later.ingested_at, later.row_id) > (held.ingested_at, held.row_id)
LEFT JOIN ${landed_files} files ON files.file_id = held.file_id
WHERE held.is_rejected
QUALIFY row_number() OVER (
    PARTITION BY held.domain, held.row_id ORDER BY later.ingested_at, later.row_id) = 1
