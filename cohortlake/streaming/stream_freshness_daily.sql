WITH arrivals AS (
    SELECT domain, ingested_at,
        timezone('UTC', ingested_at) AS clock,
        greatest(60 * (hour(clock) - 8) + minute(clock), 0)::INTEGER AS latency,
        CASE domain WHEN 'DM' THEN 240 WHEN 'AE' THEN 120 ELSE 60 END AS slo_minutes
    FROM ${bronze_rows}
    WHERE domain <> 'CM'
)
SELECT domain, clock::DATE AS arrival_date, slo_minutes,
    count(*) AS row_count,
    count(*) FILTER (latency > slo_minutes) AS late_rows,
    max(ingested_at) AS last_arrival,
    max(latency) AS latency_minutes,
    late_rows = 0 AS slo_met
FROM arrivals
GROUP BY 1, 2, 3
