-- Per dose and visit, the summaries of both groups that the test against placebo is made from.
WITH visits AS (
    SELECT usubjid, treatment_arm, visit_name, avg(result_value) AS pressure
    FROM ${fact_vital_signs} JOIN ${dim_subject} USING (usubjid)
    WHERE test_code = 'SYSBP' AND result_value BETWEEN 50 AND 250
    GROUP BY ALL
), arms AS (
    SELECT visits.treatment_arm, visits.visit_name, count(*) AS n,
        avg(visits.pressure - baselines.pressure) AS mean,
        var_samp(visits.pressure - baselines.pressure) AS variance
    FROM visits JOIN visits baselines USING (usubjid)
    WHERE baselines.visit_name = 'BASELINE' AND visits.visit_name NOT IN ('SCREENING', 'BASELINE')
    GROUP BY ALL
)
SELECT dosed.treatment_arm, visit_name,
    dosed.n AS subject_count, dosed.mean AS mean_change,
    coalesce(placebo.n, 0) AS placebo_count, placebo.mean AS placebo_mean_change,
    dosed.mean - placebo.mean AS difference,
    dosed.variance, placebo.variance AS placebo_variance
FROM arms dosed
LEFT JOIN (SELECT * FROM arms WHERE treatment_arm = 'PLACEBO') placebo USING (visit_name)
WHERE dosed.treatment_arm IN ('TREATMENT_LOW', 'TREATMENT_HIGH')
