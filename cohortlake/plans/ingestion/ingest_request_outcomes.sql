SELECT request_id,
    count(*) AS processed,
    count(*) - count(reason) AS successful,
    count(reason) AS failed,
    if(failed = 0, 200, 207) AS status_code
FROM ${landed_files}
GROUP BY request_id
