WITH counts AS (
    SELECT
        count(*) - count(studyid) AS "studyid not_null",
        count(*) - count(domain) AS "domain not_null",
        count(*) - count(usubjid) AS "usubjid not_null",
        count(*) - count(aeseq) AS "aeseq not_null",
        count(*) - count(aeterm) AS "aeterm not_null",
        count(*) - count(aesev) AS "aesev not_null",
        count(*) - count(aeser) AS "aeser not_null",
        count(*) FILTER (domain <> 'AE') AS "domain allowed_values",
        count(*) FILTER (aesev NOT IN ('MILD', 'MODERATE', 'SEVERE')) AS "aesev allowed_values",
        count(*) FILTER (aeser NOT IN ('Y', 'N')) AS "aeser allowed_values",
        count(*) FILTER (aeseq < 1) AS "aeseq min_value",
        count(*) - count(DISTINCT (usubjid, aeseq)) AS "usubjid,aeseq primary_key",
        count(usubjid) - count(known) AS "usubjid foreign_key"
    FROM raw_ae LEFT JOIN (SELECT DISTINCT usubjid AS known FROM raw_dm) ON usubjid = known
)
SELECT split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2) AS check_name,
    failed_count, failed_count = 0 AS passed
FROM counts UNPIVOT (failed_count FOR label IN (COLUMNS(*)))
