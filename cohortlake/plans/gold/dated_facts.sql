-- The facts of all three domains by subject and date.
SELECT 'AE' AS domain, usubjid, start_date AS fact_date FROM ${fact_adverse_events}
UNION ALL
SELECT domain, usubjid, measured_on FROM ${measurements}
