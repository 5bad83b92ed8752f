WITH RECURSIVE edges AS ${lineage_edges},
outputs AS (SELECT * FROM ${asset_mentions} WHERE is_output),
walk(start_location, location, depth) AS (
    SELECT location, location, 0 FROM outputs WHERE layer IN ('gold', 'export')
    UNION
    SELECT start_location, source_location, depth + 1
    FROM walk JOIN edges ON target_location = location
    WHERE depth < 10
)
SELECT start_location, event_id, min(depth) AS depth, event_type, triggered_by
FROM walk JOIN outputs USING (location)
GROUP BY ALL
