WITH cells AS (
    SELECT domain, row_id, column_name, if(is_text, value, NULL) AS text,
        if(isfinite(number), number, NULL) AS number
    FROM ${sent_cells}
)
SELECT domain, row_id, column_name, usubjid, sequence_number,
    lag(row_id) OVER versions AS previous_row_id, file_id, ingested_at AS changed_at,
    lag(text) OVER versions AS old_text, text AS new_text,
    lag(number) OVER versions AS old_number, number AS new_number
FROM ${bronze_rows} JOIN cells USING (domain, row_id)
WHERE usubjid IS NOT NULL AND (domain = 'DM' OR sequence_number IS NOT NULL)
WINDOW versions AS (
    PARTITION BY domain, usubjid, sequence_number, column_name ORDER BY ingested_at, row_id)
QUALIFY previous_row_id IS NOT NULL
    AND (old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number)
