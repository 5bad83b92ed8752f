SELECT attribute, category, count(*) AS subject_count,
    round((100 * count(*) / sum(count(*)) OVER alike)::DECIMAL(28, 10), 1)::DOUBLE AS pct
FROM ${dim_subject}
UNPIVOT INCLUDE NULLS (category FOR attribute IN (treatment_arm, sex, race, ethnicity, country))
GROUP BY attribute, category
WINDOW alike AS (PARTITION BY attribute)
