SELECT domain,
    count(row_id) AS records_read,
    count(*) FILTER (in_silver) AS records_written,
    count(*) FILTER (NOT in_silver) AS records_dropped
FROM unnest(['DM', 'AE', 'VS', 'LB']) AS core(domain)
LEFT JOIN ${bronze_rows} USING (domain)
GROUP BY domain
