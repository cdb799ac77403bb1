-- The event fact of on-time rows, with July 2025 rebuilt from all rows.
WITH on_time AS (
    SELECT * FROM bronze_ops_events
    WHERE ingestion_date <= date
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ingestion_date, site_id, date, event_type, event_count) = 1
)
SELECT
    site_id,
    date,
    coalesce(event_type, 'unknown') AS event_type,
    coalesce(sum(event_count), 0)::BIGINT AS event_count,
    false AS backfilled
FROM on_time
WHERE date NOT BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
GROUP BY 1, 2, 3
UNION ALL
SELECT *, true
FROM gold_fact_ops_events_daily
WHERE date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
