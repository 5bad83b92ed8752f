-- Each result is an exact fraction of whole numbers, counted in steps of its last decimal.
WITH collected(domain, row_id, usubjid, test_code, result, unit, recorded) AS (
    SELECT 'VS', row_id, usubjid, vstestcd, trim(vsorres, ' '), vsorresu, vsstresn FROM raw_vs
    UNION ALL
    SELECT 'LB', row_id, usubjid, lbtestcd, trim(lborres, ' '), NULL, lbstresn FROM raw_lb
), fractions AS (
    SELECT *,
        (try_cast(result AS DECIMAL(28, 9)) * 1000000000)::HUGEINT AS billionths,
        CASE domain
            WHEN 'VS' THEN if(test_code IN ('TEMP', 'WEIGHT', 'HEIGHT'), 10, 1)
            ELSE if(test_code = 'CREAT', 100, 10)
        END AS steps,
        CASE
            WHEN test_code = 'TEMP' AND unit = 'F' THEN [(billionths - 32000000000) * 5, 9]
            WHEN test_code = 'WEIGHT' AND unit = 'LB' THEN [billionths * 45359237, 100000000]
            WHEN test_code = 'HEIGHT' AND unit = 'in' THEN [billionths * 254, 100]
            ELSE [billionths, 1]
        END AS fraction
    FROM collected
    WHERE test_code IS NOT NULL AND regexp_full_match(result, '-?\d{1,9}(\.\d{1,9})?')
), rounded AS (
    SELECT *,
        fraction[2] * 1000000000 AS denominator,
        abs(fraction[1]) * steps // denominator AS whole,
        abs(fraction[1]) * steps % denominator AS rest,
        if(isfinite(recorded), recorded, NULL) AS recorded_value,
        sign(fraction[1]) * (whole + (2 * rest + whole % 2 > denominator)::INTEGER) / steps
            AS derived_value
    FROM fractions
)
SELECT domain, row_id, usubjid, test_code, recorded_value, derived_value,
    if(recorded_value IS NULL, 'missing', 'differs') AS problem
FROM rounded
WHERE recorded_value IS NULL OR abs(recorded_value - derived_value) > 1e-6
