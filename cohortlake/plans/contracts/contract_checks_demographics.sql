WITH counts AS (
    SELECT
        count(*) - count(studyid) AS "studyid not_null",
        count(*) - count(domain) AS "domain not_null",
        count(*) - count(usubjid) AS "usubjid not_null",
        count(*) - count(subjid) AS "subjid not_null",
        count(*) - count(siteid) AS "siteid not_null",
        count(*) - count(age) AS "age not_null",
        count(*) - count(ageu) AS "ageu not_null",
        count(*) - count(sex) AS "sex not_null",
        count(*) - count(DISTINCT [usubjid]) AS "usubjid unique",
        count(*) FILTER (domain <> 'DM') AS "domain allowed_values",
        count(*) FILTER (ageu <> 'YEARS') AS "ageu allowed_values",
        count(*) FILTER (sex NOT IN ('M', 'F', 'U', 'UNDIFFERENTIATED')) AS "sex allowed_values",
        count(*) FILTER (age < 0) AS "age min_value",
        count(*) FILTER (age > 120) AS "age max_value",
        count(*) FILTER (NOT regexp_matches(rfstdtc, '^\d{4}-\d{2}-\d{2}')) AS "rfstdtc pattern"
    FROM raw_dm
)
SELECT split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2) AS check_name,
    failed_count, failed_count = 0 AS passed
FROM counts UNPIVOT (failed_count FOR label IN (COLUMNS(*)))
