SELECT domain, usubjid,
    if(usubjid IS NULL, 'missing_id', 'unknown_subject') AS problem,
    count(*) AS row_count,
    min(ingested_at) AS first_ingested_at
FROM ${bronze_rows} ANTI JOIN raw_dm USING (usubjid)
WHERE domain <> 'DM'
GROUP BY domain, usubjid
