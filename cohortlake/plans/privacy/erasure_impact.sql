WITH RECURSIVE edges AS ${lineage_edges},
walk(usubjid, location, hops) USING KEY (usubjid, location) AS (
    SELECT DISTINCT usubjid, 's3://' || bucket || '/' || source_key, 0
    FROM ${bronze_rows}
    JOIN ${landed_files} USING (file_id)
    SEMI JOIN erasure_requests USING (usubjid)
    UNION ALL
    SELECT DISTINCT walk.usubjid, target_location, walk.hops + 1
    FROM walk
    JOIN edges ON source_location = walk.location
    ANTI JOIN recurring.walk seen ON seen.usubjid = walk.usubjid AND seen.location = target_location
)
SELECT * FROM walk
