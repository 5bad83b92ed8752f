SELECT file_id,
    count(usubjid) AS silver_rows,
    count(*) - count(usubjid) AS quarantined_rows,
    count(DISTINCT usubjid) AS subject_count
FROM raw_vs
GROUP BY file_id
