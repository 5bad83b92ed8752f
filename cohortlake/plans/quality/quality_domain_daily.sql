WITH arrivals AS ${screened_rows},
cells AS (
    SELECT domain, row_id, count(*) AS cells, count(*) FILTER (is_missing) AS null_cells
    FROM ${sent_cells}
    GROUP BY domain, row_id
), changes AS (
    SELECT domain, arrival_date, count(*) AS changes, count(*) FILTER (is_breaking) AS breaking
    FROM (SELECT DISTINCT domain, arrival_date, file_id FROM arrivals)
    JOIN ${schema_drift} USING (file_id)
    GROUP BY domain, arrival_date
)
SELECT domain, arrival_date,
    count(*) AS records_received,
    count(*) FILTER (is_rejected) AS records_quarantined,
    count(*) FILTER (NOT is_rejected) AS records_processed,
    round((records_quarantined / count(*))::DECIMAL(28, 10), 4)::DOUBLE AS quarantine_rate,
    round((records_processed / count(*))::DECIMAL(28, 10), 4)::DOUBLE AS validation_pass_rate,
    round((sum(null_cells) / sum(cells))::DECIMAL(28, 10), 4)::DOUBLE AS null_rate,
    round((1 - count(DISTINCT (usubjid, sequence_number)) / count(*))::DECIMAL(28, 10), 4)::DOUBLE
        AS duplicate_rate,
    greatest(max(epoch_us(ingested_at)) // 60000000 % 1440 - 480, 0)::INTEGER AS latency_minutes,
    latency_minutes <= CASE domain WHEN 'DM' THEN 240 WHEN 'AE' THEN 120 ELSE 60 END
        AS freshness_slo_met,
    coalesce(any_value(changes), 0) AS schema_changes,
    coalesce(any_value(breaking), 0) AS breaking_changes
FROM arrivals
JOIN cells USING (domain, row_id)
LEFT JOIN changes USING (domain, arrival_date)
GROUP BY domain, arrival_date
