-- Per bronze row and rule: whether it fails within its table, and within its file.
WITH dm AS (
    SELECT row_id, file_id, usubjid,
        count(*) OVER (PARTITION BY usubjid) > 1 AS DM_001,
        usubjid IS NULL AS DM_002,
        age < 0 OR age > 120 AS DM_003,
        sex IS NULL OR upper(sex) NOT IN ('M', 'F', 'U', 'UNDIFFERENTIATED') AS DM_004,
        arm IS NULL AS DM_005,
        try_cast(regexp_extract(left(rfstdtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE) IS NULL
            AS DM_006
    FROM raw_dm
), ae AS (
    SELECT row_id, file_id, usubjid,
        usubjid IS NULL AS AE_001,
        aeterm IS NULL AS AE_002,
        aesev IS NULL OR upper(aesev) NOT IN ('MILD', 'MODERATE', 'SEVERE') AS AE_003,
        aeser IS NULL OR upper(aeser) NOT IN ('Y', 'N') AS AE_004,
        aeendtc < aestdtc AS AE_005
    FROM raw_ae
), vs AS (
    SELECT row_id, file_id, usubjid,
        usubjid IS NULL AS VS_001,
        vstestcd IS NULL AS VS_002,
        vsstresn < 0 AS VS_003,
        NOT isnan(vsstresn) AND CASE vstestcd
            WHEN 'HR' THEN vsstresn NOT BETWEEN 20 AND 250
            WHEN 'SYSBP' THEN vsstresn NOT BETWEEN 50 AND 250
            WHEN 'TEMP' THEN vsstresn NOT BETWEEN 30 AND 45
        END AS VS_004
    FROM raw_vs
), lb AS (
    SELECT row_id, file_id, usubjid,
        usubjid IS NULL AS LB_001,
        lbtestcd IS NULL AS LB_002,
        upper(lbnrind) NOT IN ('LOW', 'NORMAL', 'HIGH', 'ABNORMAL') AS LB_003,
        NOT isnan(lbornrlo) AND lbornrlo >= lbornrhi AS LB_004
    FROM raw_lb
), outcomes AS (
    FROM dm UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS('^DM_')))
    UNION ALL FROM ae UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS('^AE_')))
    UNION ALL FROM vs UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS('^VS_')))
    UNION ALL FROM lb UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS('^LB_')))
)
SELECT domain, row_id, file_id, usubjid, rule_name, severity,
    fails IS TRUE AS fails_in_table,
    if(rule_name = 'DM_001', count(*) OVER (PARTITION BY rule_name, file_id, usubjid) > 1,
        fails IS TRUE) AS fails_in_file
FROM outcomes JOIN ${rule_list} USING (rule_name)
