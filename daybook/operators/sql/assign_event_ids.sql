-- Each row of the events table with a running id.
SELECT
    printf('evt-%06d', row_number() OVER (ORDER BY ts, events.event_id, event_type)) AS event_id,
    events.event_id AS source_event_id,
    ts::DATE AS date,
    event_type
FROM events
