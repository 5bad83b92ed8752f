SELECT row_id, usubjid,
    row_number() OVER (PARTITION BY usubjid ORDER BY start_date, aeseq, row_id) AS event_number,
    (start_date - enrollment_date + 1)::INTEGER AS start_day,
    (events.end_date - enrollment_date + 1)::INTEGER AS end_day,
    if(severity = 'SEVERE' OR outcome = 'FATAL', 'Y', 'N') AS derived_serious,
    is_serious IS DISTINCT FROM derived_serious AS serious_differs
FROM ${fact_adverse_events} events
JOIN (SELECT row_id, aeseq FROM raw_ae) USING (row_id)
LEFT JOIN ${dim_subject} USING (usubjid)
