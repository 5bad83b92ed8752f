SELECT domain, region, year(fact_date)::INTEGER AS year, quarter(fact_date)::INTEGER AS quarter,
    count(*) AS record_count,
    count(DISTINCT usubjid) AS subject_count,
    count(DISTINCT site_id) AS site_count
FROM ${dated_facts}
LEFT JOIN ${dim_subject} USING (usubjid)
LEFT JOIN study_sites ON siteid = site_id
GROUP BY ALL
