SELECT DISTINCT event_id, event_type, timezone('UTC', event_time)::DATE AS event_date,
    triggered_by, validation_status, duration_seconds,
    coalesce(len(input_assets), 0)::INTEGER AS input_count,
    coalesce(len(output_assets), 0)::INTEGER AS output_count,
    coalesce(list_sum([asset.record_count FOR asset IN input_assets]), 0)::BIGINT AS records_in,
    coalesce(list_sum([asset.record_count FOR asset IN output_assets]), 0)::BIGINT AS records_out,
    coalesce(records_rejected, 0) AS records_rejected
FROM lineage_events
