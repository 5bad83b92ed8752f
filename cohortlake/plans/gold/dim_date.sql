WITH days AS (
    SELECT unnest(generate_series(min(fact_date), max(fact_date), INTERVAL 1 DAY))::DATE AS d
    FROM ${dated_facts}
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date,
    year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
    month(d)::INTEGER AS month, day(d)::INTEGER AS day,
    isodow(d) >= 6 AS is_weekend,
    strftime(d, '%m-%d') IN ('01-01', '12-25') AS is_holiday
FROM days
