-- Every row of ops_events with its cells typed. An unreadable cell is null.
WITH parsed AS (
    SELECT
        event_id, site_id, event_type,
        try_cast(regexp_extract(COLUMNS(['date', 'ingestion_date']),
            '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE),
        try_cast(regexp_extract(COLUMNS(['event_count']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM ops_events
)
SELECT
    nullif(event_id, '') AS event_id,
    site_id,
    if(year(date) > 0, date, NULL) AS date,
    nullif(event_type, '') AS event_type,
    if(event_count = floor(event_count), try_cast(event_count AS INTEGER), NULL) AS event_count,
    if(year(ingestion_date) > 0, ingestion_date, NULL) AS ingestion_date
FROM parsed
