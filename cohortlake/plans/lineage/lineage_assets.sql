SELECT location,
    left(md5(location), 12) AS asset_id,
    string_split(location, '/')[-1] AS asset_name,
    first(layer ORDER BY event_time DESC, layer) FILTER (layer IS NOT NULL) AS layer,
    count(DISTINCT event_id) FILTER (is_output) AS producer_count,
    count(DISTINCT event_id) FILTER (NOT is_output) AS consumer_count,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM ${asset_mentions}
GROUP BY location
