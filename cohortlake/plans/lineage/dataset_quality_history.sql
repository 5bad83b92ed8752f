WITH outputs AS (
    SELECT message_id, event_time,
        unnest(json_extract(document, '$.outputs[*]')) AS entry,
        generate_subscripts(json_extract(document, '$.outputs[*]'), 1)::INTEGER AS output_position
    FROM ${valid_run_messages}
    WHERE event_type = 'COMPLETE'
), reports AS (
    SELECT message_id, output_position,
        entry ->> '$.namespace' AS dataset_namespace,
        entry ->> '$.name' AS dataset_name,
        event_time,
        try_cast(entry ->> '$.facets.dataQuality.rowCount' AS BIGINT) AS row_count,
        try_cast(entry ->> '$.facets.dataQuality.validationPassRate' AS DOUBLE) AS pass_rate,
        list_sum((entry ->> '$.facets.dataQuality.nullCount.*')::BIGINT[])::BIGINT AS null_cells,
        pass_rate < 0.98 AS below_slo
    FROM outputs
    WHERE json_type(entry, '$.facets.dataQuality') = 'OBJECT'
)
SELECT *,
    row_count - lag(row_count) OVER (
        PARTITION BY dataset_namespace, dataset_name
        ORDER BY event_time, message_id, output_position) AS row_count_change
FROM reports
