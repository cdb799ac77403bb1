-- The first arrival of each event id, with missing types labelled and missing counts set to 0.
WITH kept AS (
    SELECT * FROM bronze_ops_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ingestion_date, site_id, date, event_type, event_count) = 1
)
SELECT
    event_id,
    site_id,
    date,
    coalesce(event_type, 'unknown') AS event_type,
    coalesce(event_count, 0) AS event_count
FROM kept
