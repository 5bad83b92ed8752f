WITH marked AS (
    SELECT *, (usubjid IN (SELECT usubjid FROM erasure_requests)) IS NOT TRUE AS remains
    FROM ${governed_rows}
)
SELECT domain,
    count(row_id) AS received,
    count(*) FILTER (NOT remains) AS erased,
    count(DISTINCT usubjid) FILTER (NOT remains) AS subjects_erased,
    count(*) FILTER (remains AND held_by = 'contract') AS held_by_contract,
    count(*) FILTER (remains AND held_by = 'rules') AS held_by_rules,
    count(*) FILTER (remains AND held_by IS NULL AND NOT is_published) AS superseded,
    count(*) FILTER (remains AND is_published) AS published,
    count(*) FILTER (remains AND is_published AND NOT has_subject) AS without_subject
FROM unnest(['DM', 'AE', 'VS', 'LB']) AS core(domain)
LEFT JOIN marked USING (domain)
GROUP BY domain
