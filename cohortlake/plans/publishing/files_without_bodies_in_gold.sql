-- The account of landing_to_gold_run for tables in which no notice has a body.
WITH subjects AS (
    SELECT usubjid, last(row_id ORDER BY ingested_at, row_id) AS latest_row_id
    FROM ${bronze_rows} SEMI JOIN (FROM ${landed_files} WHERE reason IS NULL) USING (file_id)
    WHERE domain = 'DM' AND in_silver
    GROUP BY usubjid
)
SELECT files.file_id, if(reason IS NULL, 'success', 'error') AS status,
    count(row_id) AS bronze_rows,
    count(*) FILTER (in_silver) AS silver_rows,
    count(*) FILTER (loaded.domain = 'DM' AND row_id = latest_row_id) AS subject_rows,
    count(*) FILTER (loaded.domain <> 'DM' AND in_silver) AS fact_rows,
    count(*) FILTER (in_silver AND latest_row_id IS NULL) AS without_subject
FROM ${landed_files} files
LEFT JOIN ${bronze_rows} loaded
    ON loaded.file_id = files.file_id AND reason IS NULL AND loaded.domain <> 'CM'
LEFT JOIN subjects USING (usubjid)
GROUP BY ALL
