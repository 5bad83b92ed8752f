WITH contents AS (
    SELECT domain, row_id, list(value ORDER BY column_name) AS content
    FROM ${sent_cells}
    GROUP BY domain, row_id
)
SELECT domain, usubjid, sequence_number,
    count(*) AS row_count,
    count(DISTINCT file_id) AS file_count,
    count(DISTINCT content) AS variant_count,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM ${bronze_rows} JOIN contents USING (domain, row_id)
GROUP BY domain, usubjid, sequence_number
HAVING count(*) > 1
