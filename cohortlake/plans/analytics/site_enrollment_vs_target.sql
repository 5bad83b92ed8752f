SELECT coalesce(siteid, site_id) AS site_id, siteid IS NOT NULL AS is_registered,
    study_sites.country, enrollment_target,
    count(usubjid) AS enrolled,
    CASE WHEN enrollment_target > 0 THEN round(100 * enrolled / enrollment_target)
    END AS pct_of_target,
    round(100 * count(*) FILTER (events > 0) / nullif(enrolled, 0)) AS ae_reporting_pct
FROM study_sites
FULL JOIN (SELECT * FROM ${subjects_with_events} WHERE site_id IS NOT NULL) ON siteid = site_id
GROUP BY 1, 2, 3, 4
