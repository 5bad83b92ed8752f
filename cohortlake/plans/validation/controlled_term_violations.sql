WITH code_lists(column_name, terms) AS (VALUES
    ('sex', ['M', 'F', 'U', 'UNDIFFERENTIATED']),
    ('race', ['WHITE', 'BLACK OR AFRICAN AMERICAN', 'ASIAN', 'AMERICAN INDIAN OR ALASKA NATIVE',
        'NATIVE HAWAIIAN OR OTHER PACIFIC ISLANDER', 'MULTIPLE', 'OTHER', 'UNKNOWN']),
    ('aesev', ['MILD', 'MODERATE', 'SEVERE']),
    ('aeser', ['Y', 'N']),
    ('aerel', ['NOT RELATED', 'UNLIKELY RELATED', 'POSSIBLY RELATED', 'PROBABLY RELATED',
        'DEFINITELY RELATED']),
    ('vsnrind', ['LOW', 'NORMAL', 'HIGH']),
    ('lbnrind', ['LOW', 'NORMAL', 'HIGH', 'ABNORMAL'])
)
SELECT domain, column_name, value AS found_value, count(*) AS row_count,
    if(list_contains(terms, trim(upper(value), ' ')), trim(upper(value), ' '), NULL)
        AS suggested_value
FROM ${sent_cells} JOIN code_lists USING (column_name)
WHERE NOT list_contains(terms, value)
GROUP BY domain, column_name, value, terms
