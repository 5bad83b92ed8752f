-- The rows of the four core domains with their verdict, each file being a dataset.
WITH verdicts AS (
    SELECT domain, row_id,
        bool_or(fails_in_file AND severity = 'error') AS is_rejected,
        string_agg(rule_name, ',' ORDER BY rule_name) FILTER (fails_in_file) AS failed_rules
    FROM ${rule_outcomes}
    GROUP BY domain, row_id
)
SELECT *, timezone('UTC', ingested_at)::DATE AS arrival_date
FROM ${bronze_rows} JOIN verdicts USING (domain, row_id)
