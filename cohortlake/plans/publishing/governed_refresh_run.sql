SELECT domain,
    count(row_id) AS received,
    count(*) FILTER (held_by = 'contract') AS held_by_contract,
    count(*) FILTER (held_by = 'rules') AS held_by_rules,
    count(*) FILTER (held_by IS NULL AND NOT is_published) AS superseded,
    count(*) FILTER (is_published) AS published,
    count(*) FILTER (is_published AND NOT has_subject) AS without_subject
FROM unnest(['DM', 'AE', 'VS', 'LB']) AS core(domain)
LEFT JOIN ${governed_rows} USING (domain)
GROUP BY domain
