SELECT row_id, studyid, 'LB' AS domain, usubjid, try_cast(lbseq AS INTEGER) AS lbseq, lbtestcd,
    lbtest, lborres, lborresu,
    if(isfinite(lbstresn), lbstresn, NULL) AS lbstresn,
    lbstresu, lbnrind,
    if(isfinite(lbornrlo), lbornrlo, NULL) AS lbornrlo,
    if(isfinite(lbornrhi), lbornrhi, NULL) AS lbornrhi,
    visitnum, visit, lbdtc
FROM raw_lb
WHERE usubjid IS NOT NULL
