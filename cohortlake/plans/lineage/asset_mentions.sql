-- Every located asset that an event lists, on either side.
SELECT DISTINCT event_id, event_type, event_time, triggered_by, is_output, location, layer
FROM (
    SELECT *, false AS is_output, unnest(input_assets, recursive := true) FROM lineage_events
    UNION ALL
    SELECT *, true, unnest(output_assets, recursive := true) FROM lineage_events
)
WHERE location IS NOT NULL
