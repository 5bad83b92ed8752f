SELECT usubjid, aeseq,
    count(*) OVER reports AS report_count,
    ingested_at AS first_reported_at,
    try_cast(regexp_extract(left(aestdtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS start_date,
    (timezone('UTC', ingested_at)::DATE - start_date)::INTEGER AS days_to_report,
    days_to_report > 15 AS is_overdue
FROM raw_ae
WHERE usubjid IS NOT NULL AND aeseq IS NOT NULL AND aeterm IS NOT NULL AND upper(aeser) = 'Y'
WINDOW reports AS (PARTITION BY usubjid, aeseq)
QUALIFY row_number() OVER (reports ORDER BY ingested_at, row_id) = 1
