WITH records AS (
    SELECT 'AE' AS domain, usubjid, severity, is_serious FROM ${fact_adverse_events}
    UNION ALL BY NAME
    SELECT * FROM ${measurements}
)
SELECT usubjid, site_id, treatment_arm,
    count(*) FILTER (domain = 'AE') AS ae_count,
    count(*) FILTER (is_serious = 'Y') AS serious_ae_count,
    CASE
        WHEN bool_or(severity = 'SEVERE') THEN 'SEVERE'
        WHEN bool_or(severity = 'MODERATE') THEN 'MODERATE'
        WHEN bool_or(severity = 'MILD') THEN 'MILD'
    END AS worst_severity,
    count(*) FILTER (domain = 'VS') AS vital_count,
    count(*) FILTER (domain = 'LB') AS lab_count,
    count(*) FILTER (domain = 'LB' AND normal_range_indicator IN ('HIGH', 'LOW'))
        AS abnormal_lab_count,
    max(measured_on) AS last_measured
FROM ${dim_subject} LEFT JOIN records USING (usubjid)
GROUP BY usubjid, site_id, treatment_arm
