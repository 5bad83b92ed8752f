WITH listed(domain, column_name) AS (
    SELECT 'DM', column_name FROM (DESCRIBE raw_dm)
    UNION ALL SELECT 'AE', column_name FROM (DESCRIBE raw_ae)
    UNION ALL SELECT 'VS', column_name FROM (DESCRIBE raw_vs)
    UNION ALL SELECT 'LB', column_name FROM (DESCRIBE raw_lb)
    UNION ALL SELECT 'CM', column_name FROM (DESCRIBE raw_cm)
)
SELECT 'raw_' || lower(domain) AS table_name, column_name,
    count(row_id) AS row_count,
    count(*) OVER (PARTITION BY domain)::INTEGER AS column_count,
    count(*) FILTER (is_missing) AS null_count,
    count(DISTINCT value) FILTER (NOT is_missing) AS distinct_count
FROM listed LEFT JOIN ${bronze_cells} USING (domain, column_name)
WHERE column_name NOT IN ('row_id', 'file_id', 'ingested_at')
GROUP BY domain, column_name
