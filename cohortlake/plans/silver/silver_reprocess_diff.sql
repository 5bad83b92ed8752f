SELECT domain, row_id, usubjid, arrival_date AS ingestion_date,
    if(in_silver, 'removed', 'added') AS change_type
FROM ${screened_rows}
WHERE in_silver = is_rejected
