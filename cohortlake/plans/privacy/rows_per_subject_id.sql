-- Per bronze row, the rows of all domains that share its subject id and hence its token.
SELECT domain, row_id, nullif(count(usubjid) OVER (PARTITION BY usubjid), 0) AS token_rows
FROM ${bronze_rows}
