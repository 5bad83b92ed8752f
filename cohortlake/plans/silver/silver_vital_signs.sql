SELECT row_id, studyid, 'VS' AS domain, usubjid, try_cast(vsseq AS INTEGER) AS vsseq, vstestcd,
    vstest, vsorres, vsorresu, if(isfinite(vsstresn), vsstresn, NULL) AS vsstresn, vsstresu,
    vsnrind, visitnum, visit, vsdtc
FROM raw_vs
WHERE usubjid IS NOT NULL
