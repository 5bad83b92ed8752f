WITH records AS (
    SELECT domain, usubjid, sequence_number, upper(normal_range_indicator) AS flag,
        try_cast(regexp_extract(left(date_text, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS measured_on,
        row_number() OVER (PARTITION BY domain, usubjid, sequence_number) AS occurrence
    FROM (
        SELECT 'VS', usubjid, vsseq, vsnrind, vsdtc FROM raw_vs
        UNION ALL
        SELECT 'LB', usubjid, lbseq, lbnrind, lbdtc FROM raw_lb
    ) AS sent(domain, usubjid, sequence_number, normal_range_indicator, date_text)
)
SELECT site_id, domain,
    count(*) AS row_count,
    count(*) FILTER (measured_on IS NULL) AS missing_date,
    count(*) FILTER (flag IN ('LOW', 'HIGH')) AS outside_range,
    count(*) FILTER (flag NOT IN ('LOW', 'NORMAL', 'HIGH', 'ABNORMAL')) AS invalid_term,
    count(*) FILTER (occurrence > 1 AND usubjid IS NOT NULL AND sequence_number IS NOT NULL)
        AS duplicate_records
FROM records LEFT JOIN ${dim_subject} USING (usubjid)
GROUP BY site_id, domain
