SELECT domain, row_id, file_id, usubjid, failed_rules FROM ${screened_rows} WHERE is_rejected
