SELECT usubjid, aeseq, row_id, aeterm, aedecod, upper(aesev) AS aesev, upper(aeser) AS aeser,
    aeout, aestdtc, aeendtc,
    min(ingested_at) OVER versions AS first_ingested_at,
    ingested_at AS last_ingested_at
FROM raw_ae
WHERE usubjid IS NOT NULL AND aeseq IS NOT NULL AND aeterm IS NOT NULL
WINDOW versions AS (PARTITION BY usubjid, aeseq)
QUALIFY row_number() OVER (versions ORDER BY ingested_at DESC, row_id DESC) = 1
