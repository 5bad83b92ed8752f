SELECT row_id, studyid, 'DM' AS domain, usubjid, subjid, siteid, age::INTEGER AS age, ageu,
    upper(sex) AS sex, upper(race) AS race, ethnic, country, arm, armcd, rfstdtc, rfendtc
FROM raw_dm
WHERE usubjid IS NOT NULL AND age BETWEEN 0 AND 120 AND upper(sex) IN ('M', 'F', 'U')
