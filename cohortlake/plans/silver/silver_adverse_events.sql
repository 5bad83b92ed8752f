SELECT row_id, studyid, 'AE' AS domain, usubjid, try_cast(aeseq AS INTEGER) AS aeseq, aeterm,
    aedecod, aebodsys, upper(aesev) AS aesev, upper(aeser) AS aeser, aerel, aeout, aestdtc, aeendtc
FROM raw_ae
WHERE usubjid IS NOT NULL AND aeterm IS NOT NULL
