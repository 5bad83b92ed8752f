WITH files AS ${landed_files}
SELECT refused.file_id, refused.source_key,
    CASE
        WHEN later.file_id IS NOT NULL THEN 'resolved'
        WHEN refused.reason = 'Cannot access file' THEN 'retry'
        ELSE 'rejected'
    END AS state,
    later.file_id AS resolved_by_file_id,
    (epoch_us(later.event_time) - epoch_us(refused.event_time)) // 1000000 AS wait_seconds
FROM files refused
LEFT JOIN files later
    ON later.bucket = refused.bucket AND later.source_key = refused.source_key
    AND later.reason IS NULL AND later.event_time > refused.event_time
WHERE refused.reason IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY refused.file_id ORDER BY later.event_time, later.file_id) = 1
