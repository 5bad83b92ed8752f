WITH sizes AS (
    SELECT count(*) FILTER (treatment_arm = 'PLACEBO') AS placebo,
        count(*) FILTER (treatment_arm = 'TREATMENT_LOW') AS low,
        count(*) FILTER (treatment_arm = 'TREATMENT_HIGH') AS high
    FROM ${dim_subject}
), terms AS (
    SELECT ae_preferred_term,
        count(DISTINCT usubjid) FILTER (treatment_arm = 'PLACEBO') AS placebo_n,
        count(DISTINCT usubjid) FILTER (treatment_arm = 'TREATMENT_LOW') AS low_n,
        count(DISTINCT usubjid) FILTER (treatment_arm = 'TREATMENT_HIGH') AS high_n,
        placebo_n + low_n + high_n AS cases,
        (SELECT sizes FROM sizes) AS arm
    FROM ${events_of_subjects}
    WHERE ae_preferred_term IS NOT NULL
    GROUP BY ae_preferred_term
    HAVING cases > 0
), tables AS (
    -- The six cells of each term's table as observed count, row total and column total.
    SELECT *, arm.placebo + arm.low + arm.high AS total,
        [
            [placebo_n, arm.placebo, cases], [arm.placebo - placebo_n, arm.placebo, total - cases],
            [low_n, arm.low, cases], [arm.low - low_n, arm.low, total - cases],
            [high_n, arm.high, cases], [arm.high - high_n, arm.high, total - cases]
        ] AS cells
    FROM terms
)
SELECT ae_preferred_term, placebo_n, low_n, high_n,
    100 * placebo_n / nullif(arm.placebo, 0) AS placebo_pct,
    100 * low_n / nullif(arm.low, 0) AS low_pct,
    100 * high_n / nullif(arm.high, 0) AS high_pct,
    CASE WHEN least(arm.placebo, arm.low, arm.high, total - cases) > 0 THEN
        list_sum([(c[1] - c[2] * c[3] / total) ** 2 / (c[2] * c[3] / total) FOR c IN cells])
    END AS chi_square,
    exp(-chi_square / 2) AS p_value,
    (p_value < 0.05) IS TRUE AS is_signal
FROM tables
