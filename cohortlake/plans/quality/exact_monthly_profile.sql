-- The exact figures that the approximate profile estimates.
WITH periods AS (
    SELECT domain, row_id,
        unnest([strftime(timezone('UTC', ingested_at), '%Y-%m'), 'ALL']) AS arrival_month
    FROM ${bronze_rows}
    WHERE domain IN ('VS', 'LB')
)
SELECT 'raw_' || lower(domain) AS table_name, arrival_month, column_name,
    count(*) AS row_count,
    count(*) FILTER (is_missing) AS null_count,
    count(DISTINCT value) FILTER (NOT is_missing) AS distinct_count
FROM ${bronze_cells} JOIN periods USING (domain, row_id)
GROUP BY domain, arrival_month, column_name
