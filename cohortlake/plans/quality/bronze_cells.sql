-- One row per cell of the five bronze domains, with its value as text.
WITH texts AS (
    FROM (SELECT 'DM' AS code, row_id AS id, file_id AS file, COLUMNS(*)::VARCHAR FROM raw_dm)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (code, id, file))))
    UNION ALL
    FROM (SELECT 'AE' AS code, row_id AS id, file_id AS file, COLUMNS(*)::VARCHAR FROM raw_ae)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (code, id, file))))
    UNION ALL
    FROM (SELECT 'VS' AS code, row_id AS id, file_id AS file, COLUMNS(*)::VARCHAR FROM raw_vs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (code, id, file))))
    UNION ALL
    FROM (SELECT 'LB' AS code, row_id AS id, file_id AS file, COLUMNS(*)::VARCHAR FROM raw_lb)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (code, id, file))))
    UNION ALL
    FROM (SELECT 'CM' AS code, row_id AS id, file_id AS file, COLUMNS(*)::VARCHAR FROM raw_cm)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (code, id, file))))
)
SELECT code AS domain, id AS row_id, file AS file_id, column_name,
    NOT regexp_full_match(column_name, '.+_id|age|..seq|..stresn|lbornr..|visitnum|cmdose')
        AS is_text,
    if(NOT is_text AND cell = '-0.0', '0.0', cell) AS value,
    cell IS NULL OR (NOT is_text AND cell LIKE '%nan') AS is_missing,
    if(is_text OR is_missing, NULL, try_cast(cell AS DOUBLE)) AS number
FROM texts
