WITH reports AS (
    SELECT arrival_date AS report_date,
        sum(records_received)::BIGINT AS total_received,
        sum(records_processed)::BIGINT AS total_processed,
        sum(records_quarantined)::BIGINT AS total_quarantined,
        sum(schema_changes)::BIGINT AS schema_changes,
        sum(breaking_changes)::BIGINT AS breaking_changes,
        round(weighted_avg(validation_pass_rate, records_received)::DECIMAL(28, 10), 4)::DOUBLE
            AS overall_pass_rate,
        round((total_quarantined / greatest(total_processed, 1))::DECIMAL(28, 10), 4)::DOUBLE
            AS quarantine_rate,
        avg(freshness_slo_met::INTEGER) AS freshness_compliance,
        avg((validation_pass_rate >= 0.98)::INTEGER) AS quality_compliance,
        CASE
            WHEN overall_pass_rate >= 0.98 AND freshness_compliance >= 0.95 THEN 'HEALTHY'
            WHEN overall_pass_rate >= 0.95 AND freshness_compliance >= 0.90 THEN 'WARNING'
            ELSE 'CRITICAL'
        END AS health,
        CASE WHEN freshness_compliance < 0.95 THEN concat_ws(', ',
            max(domain) FILTER (domain = 'DM' AND NOT freshness_slo_met),
            max(domain) FILTER (domain = 'AE' AND NOT freshness_slo_met),
            max(domain) FILTER (domain = 'VS' AND NOT freshness_slo_met),
            max(domain) FILTER (domain = 'LB' AND NOT freshness_slo_met))
        END AS late_domains,
        sum(breaking_changes) > 0 AS breaking_alert,
        20 * total_quarantined > sum(records_received) AS quarantine_alert
    FROM ${quality_domain_daily}
    GROUP BY report_date
), days AS (
    SELECT report_date, total_received AS received, total_quarantined AS quarantined,
        total_processed / total_received AS pass_rate
    FROM reports
)
SELECT reports.*,
    round((100 * (this.received / was.received - 1))::DECIMAL(28, 10), 1)::DOUBLE
        AS volume_change_pct,
    round((100 * (this.pass_rate / nullif(was.pass_rate, 0) - 1))::DECIMAL(28, 10), 2)::DOUBLE
        AS quality_change_pct,
    round((100 * (this.quarantined / nullif(was.quarantined, 0) - 1))::DECIMAL(28, 10), 1)::DOUBLE
        AS quarantine_change_pct,
    CASE
        WHEN abs(volume_change_pct) <= 5 THEN 'stable'
        WHEN volume_change_pct > 0 THEN 'increasing'
        WHEN volume_change_pct < 0 THEN 'decreasing'
    END AS volume_trend,
    CASE
        WHEN abs(quality_change_pct) <= 0.5 THEN 'stable'
        WHEN quality_change_pct > 0 THEN 'improving'
        WHEN quality_change_pct < 0 THEN 'degrading'
    END AS quality_trend
FROM reports
JOIN days this USING (report_date)
LEFT JOIN days was ON was.report_date = this.report_date - 1
