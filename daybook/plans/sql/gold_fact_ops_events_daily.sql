-- The total event count per site, day and type.
SELECT site_id, date, event_type, sum(event_count)::BIGINT AS event_count
FROM silver_ops_events
GROUP BY ALL
