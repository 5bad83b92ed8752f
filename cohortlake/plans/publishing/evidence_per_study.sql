-- The number of records in each item of a study's submission package, where there are any.
WITH RECURSIVE bronze AS (SELECT * FROM ${bronze_rows} WHERE domain <> 'CM'),
files AS (SELECT DISTINCT studyid, domain, file_id FROM bronze),
edges AS ${lineage_edges},
messages AS ${valid_run_messages},
places(studyid, location) AS (
    SELECT studyid, 's3://' || bucket || '/' || source_key
    FROM files JOIN ${landed_files} USING (file_id)
    UNION
    SELECT studyid, target_location FROM places JOIN edges ON source_location = location
), steps AS (
    SELECT DISTINCT studyid, event_id
    FROM places JOIN ${asset_mentions} USING (location)
    WHERE NOT is_output
), datasets AS (
    SELECT run_id,
        unnest(list_concat(document ->> '$.inputs[*].name', document ->> '$.outputs[*].name'))
            AS name
    FROM messages
), runs AS (
    SELECT DISTINCT studyid, run_id
    FROM (SELECT DISTINCT studyid FROM files)
    JOIN datasets ON list_contains(string_split(lower(name), '/'), lower(studyid))
), items(studyid, item) AS (
    SELECT studyid, 'dataset_' || lower(domain) FROM bronze WHERE in_silver
    UNION ALL SELECT studyid, 'validation_reports' FROM files
    UNION ALL SELECT studyid, 'contract_results'
        FROM files JOIN ${contract_gate_run} USING (domain, file_id)
    UNION ALL SELECT studyid, 'lineage' FROM steps
    UNION ALL SELECT studyid, 'run_events' FROM runs JOIN messages USING (run_id)
)
SELECT studyid, item, count(*) AS record_count FROM items GROUP BY ALL
