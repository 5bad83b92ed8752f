WITH measured AS (
    SELECT 'VS' AS code, studyid, domain, usubjid, vsseq AS seq, vstestcd AS testcd,
        vsnrind AS nrind, vsdtc AS dtc, row_id
    FROM raw_vs
    UNION ALL
    SELECT 'LB', studyid, domain, usubjid, lbseq, lbtestcd, lbnrind, lbdtc, row_id FROM raw_lb
), counts AS (
    SELECT code,
        count(row_id) - count(studyid) AS "studyid not_null",
        count(row_id) - count(domain) AS "domain not_null",
        count(row_id) - count(usubjid) AS "usubjid not_null",
        count(row_id) - count(seq) AS "xxseq not_null",
        count(row_id) - count(testcd) AS "xxtestcd not_null",
        count(*) FILTER (domain <> code) AS "domain allowed_values",
        count(*) FILTER (
            nrind NOT IN ('LOW', 'NORMAL', 'HIGH') AND (code = 'VS' OR nrind <> 'ABNORMAL')
        ) AS "xxnrind allowed_values",
        count(*) FILTER (seq < 1) AS "xxseq min_value",
        count(*) FILTER (NOT regexp_matches(dtc, '^\d{4}-\d\d-\d\d')) AS "xxdtc pattern",
        count(row_id) - count(DISTINCT (usubjid, seq)) FILTER (row_id IS NOT NULL)
            AS "usubjid,xxseq primary_key",
        count(usubjid) - count(known) AS "usubjid foreign_key"
    FROM unnest(['VS', 'LB']) AS domains(code)
    LEFT JOIN measured USING (code)
    LEFT JOIN (SELECT DISTINCT usubjid AS known FROM raw_dm) ON usubjid = known
    GROUP BY code
)
SELECT code AS domain, replace(split_part(label, ' ', 1), 'xx', lower(code)) AS column_name,
    split_part(label, ' ', 2) AS check_name, failed_count, failed_count = 0 AS passed
FROM counts UNPIVOT (failed_count FOR label IN (COLUMNS(* EXCLUDE code)))
