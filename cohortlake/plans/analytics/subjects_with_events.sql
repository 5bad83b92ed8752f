-- Each subject with its numbers of events and serious events.
WITH events AS (
    SELECT usubjid, count(*) AS events, count(*) FILTER (aeser = 'Y') AS serious_events
    FROM ${silver_adverse_events}
    GROUP BY usubjid
)
SELECT * REPLACE (coalesce(events, 0) AS events, coalesce(serious_events, 0) AS serious_events)
FROM ${dim_subject} LEFT JOIN events USING (usubjid)
