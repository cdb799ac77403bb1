-- The bronze events by arrival date, after a second load that starts on 2025-12-20.
SELECT
    ingestion_date,
    if(ingestion_date >= DATE '2025-12-20', 2, 1) AS load_no,
    count(*) AS row_count,
    sum(event_count)::BIGINT AS event_total
FROM bronze_ops_events
GROUP BY ALL
