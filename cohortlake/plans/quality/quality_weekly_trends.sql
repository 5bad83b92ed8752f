WITH weeks AS (
    SELECT domain, date_trunc('week', arrival_date)::DATE AS week_start,
        count(*) AS received,
        count(*) FILTER (is_rejected) AS quarantined,
        1 - quarantined / received AS pass_rate
    FROM ${screened_rows}
    GROUP BY domain, week_start
)
SELECT this.domain, this.week_start, this.received, this.quarantined,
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
FROM weeks this
LEFT JOIN weeks was ON was.domain = this.domain AND was.week_start = this.week_start - 7
