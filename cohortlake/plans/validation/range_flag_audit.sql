WITH ranges(domain, test_code, low, high) AS (VALUES
    ('VS', 'HR', 60, 100), ('VS', 'SYSBP', 90, 140), ('VS', 'DIABP', 60, 90),
    ('VS', 'TEMP', 36.1, 37.2), ('VS', 'RESP', 12, 20), ('VS', 'WEIGHT', 50, 120),
    ('VS', 'HEIGHT', 150, 195),
    ('LB', 'ALT', 7, 56), ('LB', 'AST', 10, 40), ('LB', 'CREAT', 0.7, 1.3), ('LB', 'GLUC', 70, 100),
    ('LB', 'HGB', 12, 17.5), ('LB', 'WBC', 4.5, 11), ('LB', 'PLT', 150, 400),
    ('LB', 'SODIUM', 136, 145), ('LB', 'POTASSIUM', 3.5, 5), ('LB', 'CHOL', 0, 200)
), results(domain, test_code, recorded_flag, result) AS (
    SELECT 'VS', vstestcd, vsnrind, vsstresn FROM raw_vs
    UNION ALL
    SELECT 'LB', lbtestcd, lbnrind, lbstresn FROM raw_lb
), flags AS (
    SELECT domain, test_code, recorded_flag,
        CASE
            WHEN low IS NULL OR result IS NULL OR NOT isfinite(result) THEN NULL
            WHEN result < low THEN 'LOW'
            WHEN result > high THEN 'HIGH'
            ELSE 'NORMAL'
        END AS derived_flag
    FROM results LEFT JOIN ranges USING (domain, test_code)
)
SELECT *, count(*) AS row_count, (recorded_flag = derived_flag) IS TRUE AS agrees
FROM flags
GROUP BY ALL
