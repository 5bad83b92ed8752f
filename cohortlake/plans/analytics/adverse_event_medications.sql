WITH events AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS last_day
    FROM ${fact_adverse_events}
    WHERE start_date <= last_day
), courses AS (
    SELECT row_id, usubjid, cmtrt,
        try_cast(regexp_extract(left(cmstdtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE) AS start_date,
        coalesce(try_cast(regexp_extract(left(cmendtc, 10), '^\d{4}(-\d\d?){2}$') AS DATE),
            DATE 'infinity') AS last_day
    FROM raw_cm
    WHERE cmtrt IS NOT NULL AND start_date <= last_day
)
SELECT events.row_id AS ae_row_id, courses.row_id AS cm_row_id, events.usubjid,
    ae_preferred_term AS aedecod, cmtrt,
    courses.start_date >= events.start_date AS started_during_event
FROM events
LEFT JOIN courses
    ON courses.usubjid = events.usubjid
    AND courses.start_date <= events.last_day AND events.start_date <= courses.last_day
