WITH arrivals AS (
    SELECT *, ingested_at < TIMESTAMPTZ '2024-02-01 00:00:00+00' AS is_old
    FROM ${bronze_rows}
    WHERE in_silver
), history AS (
    SELECT usubjid,
        CASE
            WHEN bool_and(NOT is_old) FILTER (domain = 'DM') THEN 'inserted'
            WHEN bool_and(is_old) FILTER (domain = 'DM') THEN 'kept'
            ELSE 'updated'
        END AS change_type,
        count(*) FILTER (domain = 'AE') AS event_count,
        count(*) FILTER (domain = 'AE' AND is_old) AS old_events
    FROM arrivals
    GROUP BY usubjid
)
SELECT usubjid, site_id, treatment_arm, age, change_type, event_count,
    if(change_type = 'inserted', old_events, 0) AS relinked_events
FROM ${dim_subject} JOIN history USING (usubjid)
