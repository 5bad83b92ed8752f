SELECT if(grouping(treatment_arm) = 1, 'Total', 'All Subjects') AS category,
    if(grouping(treatment_arm) = 1, 'ALL', treatment_arm) AS treatment_arm,
    count(*) AS n,
    round(avg(age)::DECIMAL(28, 10), 1)::DOUBLE AS age_mean,
    round(stddev_samp(age)::DECIMAL(28, 10), 1)::DOUBLE AS age_sd,
    min(age) AS age_min, max(age) AS age_max,
    sum(if(sex = 'M', 1, 0))::BIGINT AS male_n,
    round((100 * male_n / n)::DECIMAL(28, 10), 1)::DOUBLE AS male_pct,
    sum(if(sex = 'F', 1, 0))::BIGINT AS female_n,
    round((100 * female_n / n)::DECIMAL(28, 10), 1)::DOUBLE AS female_pct,
    sum(if(race = 'WHITE', 1, 0))::BIGINT AS white_n,
    round((100 * white_n / n)::DECIMAL(28, 10), 1)::DOUBLE AS white_pct,
    sum(if(race = 'BLACK OR AFRICAN AMERICAN', 1, 0))::BIGINT AS black_n,
    sum(if(race = 'ASIAN', 1, 0))::BIGINT AS asian_n
FROM ${dim_subject}
GROUP BY ROLLUP (treatment_arm)
ORDER BY 1, 2
