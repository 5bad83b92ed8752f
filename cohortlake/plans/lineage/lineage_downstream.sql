WITH RECURSIVE edges AS ${lineage_edges},
inputs AS (SELECT * FROM ${asset_mentions} WHERE NOT is_output),
walk(start_location, location, depth) AS (
    SELECT location, location, 0 FROM inputs WHERE layer = 'landing'
    UNION
    SELECT start_location, target_location, depth + 1
    FROM walk JOIN edges ON source_location = location
    WHERE depth < 10
)
SELECT start_location, event_id, min(depth) AS depth, event_type, triggered_by
FROM walk JOIN inputs USING (location)
GROUP BY ALL
