-- The rows of all five domains by their common columns, and whether silver keeps them.
SELECT 'DM' AS domain, row_id, file_id, ingested_at, studyid, usubjid,
    NULL::BIGINT AS sequence_number,
    row_id IN (SELECT row_id FROM ${silver_demographics}) AS in_silver
FROM raw_dm
UNION ALL
SELECT 'AE', row_id, file_id, ingested_at, studyid, usubjid, aeseq,
    usubjid IS NOT NULL AND aeterm IS NOT NULL
FROM raw_ae
UNION ALL
SELECT 'VS', row_id, file_id, ingested_at, studyid, usubjid, vsseq, usubjid IS NOT NULL FROM raw_vs
UNION ALL
SELECT 'LB', row_id, file_id, ingested_at, studyid, usubjid, lbseq, usubjid IS NOT NULL FROM raw_lb
UNION ALL
SELECT 'CM', row_id, file_id, ingested_at, studyid, usubjid, cmseq, false FROM raw_cm
