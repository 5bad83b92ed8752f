SELECT row_id, usubjid, lbseq, lbtestcd, if(isfinite(lbstresn), lbstresn, NULL) AS lbstresn,
    lbnrind, visit, lbdtc, ingested_at, count(*) OVER versions AS version_count
FROM raw_lb
WHERE usubjid IS NOT NULL
WINDOW versions AS (PARTITION BY usubjid, lbseq, if(lbseq IS NULL, row_id, NULL))
QUALIFY row_number() OVER (versions ORDER BY ingested_at DESC, row_id DESC) = 1
