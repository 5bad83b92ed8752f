WITH texts(domain, usubjid, text) AS (
    SELECT 'DM', usubjid, race FROM raw_dm
    UNION ALL SELECT 'AE', usubjid, aeterm FROM raw_ae
    UNION ALL SELECT 'VS', usubjid, vsorres FROM raw_vs
    UNION ALL SELECT 'LB', usubjid, lborres FROM raw_lb
)
SELECT domain, unnest(['csv', 'json', 'parquet']) AS file_format,
    count(texts.domain) AS row_count,
    count(DISTINCT usubjid) AS subject_count,
    count(texts.domain) - count(text) AS null_texts,
    coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM unnest(['DM', 'AE', 'VS', 'LB']) AS core(domain)
LEFT JOIN texts USING (domain)
GROUP BY domain
