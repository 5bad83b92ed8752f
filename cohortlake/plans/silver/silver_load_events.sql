-- The run events of a silver load, without the ids and times that differ from run to run.
WITH loads AS (
    SELECT lower(domain) AS name,
        count(row_id) AS rows_read,
        count(*) FILTER (in_silver) AS rows_written,
        count(DISTINCT usubjid) FILTER (in_silver) AS distinct_subjects
    FROM unnest(['DM', 'AE', 'VS', 'LB']) AS core(domain)
    LEFT JOIN ${bronze_rows} USING (domain)
    GROUP BY domain
)
SELECT 'bronze-to-silver-' || name AS job_name, event_type,
    'bronze/' || name AS input_name,
    'silver/' || name AS output_name,
    if(event_type = 'COMPLETE', rows_read, NULL) AS rows_read,
    if(event_type = 'COMPLETE', rows_written, NULL) AS rows_written,
    if(event_type = 'COMPLETE', distinct_subjects, NULL) AS distinct_subjects
FROM (SELECT *, unnest(['START', 'COMPLETE']) AS event_type FROM loads)
