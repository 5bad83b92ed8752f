WITH mentions AS ${asset_mentions}
SELECT DISTINCT event_id, source.location AS source_location, target.location AS target_location,
    source.event_type, source.event_time
FROM mentions source JOIN mentions target USING (event_id)
WHERE target.is_output AND NOT source.is_output
