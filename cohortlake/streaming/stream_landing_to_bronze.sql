SELECT source_system, domain, arrival_date,
    count(*) - count(reason) AS files_admitted,
    count(reason) AS files_refused,
    sum(if(reason IS NULL, size_bytes, 0))::BIGINT AS bytes_admitted
FROM ${landed_files}
GROUP BY ALL
