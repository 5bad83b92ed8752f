WITH outcomes AS (
    SELECT studyid,
        count(*) OVER (PARTITION BY studyid, usubjid) > 1 AS usubjid_unique,
        age NOT BETWEEN 0 AND 120 AS age_range,
        sex NOT IN ('M', 'F', 'U', 'UNDIFFERENTIATED') AS sex_controlled_terminology,
        arm IS NULL AS arm_not_null,
        true AS birth_date_not_null
    FROM raw_dm
)
SELECT studyid, rule_name,
    if(rule_name = 'age_range', 'warning', 'error') AS severity,
    count(*) AS records_checked,
    count(*) FILTER (fails) AS records_failed,
    round((100 * records_failed / records_checked)::DECIMAL(28, 10), 2)::DOUBLE
        AS failure_percentage,
    records_failed = 0 AS passed,
    rule_name = 'birth_date_not_null' AS rule_broken
FROM outcomes UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS(* EXCLUDE (studyid))))
GROUP BY studyid, rule_name
