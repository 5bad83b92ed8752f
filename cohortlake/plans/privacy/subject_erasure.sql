WITH silver AS (
    SELECT *, (usubjid IN (SELECT usubjid FROM erasure_requests)) IS TRUE AS is_erased
    FROM ${bronze_rows}
    WHERE in_silver
)
SELECT domain,
    count(row_id) AS rows_before,
    count(*) FILTER (is_erased) AS rows_erased,
    count(DISTINCT usubjid) FILTER (is_erased) AS subjects_erased,
    count(*) FILTER (NOT is_erased) AS rows_after
FROM unnest(['DM', 'AE', 'VS', 'LB']) AS core(domain)
LEFT JOIN silver USING (domain)
GROUP BY domain
