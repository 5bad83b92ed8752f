-- The rows of the four core domains with what the governed refresh makes of each.
WITH gated AS (
    SELECT *,
        CASE WHEN NOT is_valid THEN 'contract' WHEN is_rejected THEN 'rules' END AS held_by
    FROM ${screened_rows} LEFT JOIN ${contract_gate_run} USING (domain, file_id)
), ranked AS (
    SELECT *,
        held_by IS NULL AND (
            (domain <> 'DM' AND sequence_number IS NULL) OR row_number() OVER (
                PARTITION BY domain, usubjid, sequence_number, held_by
                ORDER BY ingested_at DESC, row_id DESC) = 1) AS is_published
    FROM gated
)
SELECT *, bool_or(domain = 'DM' AND is_published) OVER (PARTITION BY usubjid) AS has_subject
FROM ranked
