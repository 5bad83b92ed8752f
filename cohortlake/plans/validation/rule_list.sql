-- The built-in rules.
SELECT left(rule_name, 2) AS domain, *
FROM (VALUES
    ('DM_001', 'error', 'No two rows share a usubjid'),
    ('DM_002', 'error', 'usubjid is filled in'),
    ('DM_003', 'error', 'age, if given, is 0 to 120'),
    ('DM_004', 'error', 'sex is one of M, F, U, UNDIFFERENTIATED, in any case'),
    ('DM_005', 'warning', 'arm is filled in'),
    ('DM_006', 'error', 'rfstdtc begins with a full date'),
    ('AE_001', 'error', 'usubjid is filled in'),
    ('AE_002', 'error', 'aeterm is filled in'),
    ('AE_003', 'error', 'aesev is one of MILD, MODERATE, SEVERE, in any case'),
    ('AE_004', 'error', 'aeser is one of Y, N, in any case'),
    ('AE_005', 'error', 'aeendtc does not sort before aestdtc'),
    ('VS_001', 'error', 'usubjid is filled in'),
    ('VS_002', 'error', 'vstestcd is filled in'),
    ('VS_003', 'warning', 'vsstresn is not negative'),
    ('VS_004', 'warning', 'vsstresn is physiologically possible'),
    ('LB_001', 'error', 'usubjid is filled in'),
    ('LB_002', 'error', 'lbtestcd is filled in'),
    ('LB_003', 'warning', 'lbnrind, if given, is a known range flag'),
    ('LB_004', 'error', 'lbornrlo lies below lbornrhi')
) AS rules(rule_name, severity, description)
