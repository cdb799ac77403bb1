-- The clean events of all sites by day and type.
SELECT date, event_type, count(*) AS distinct_events, sum(event_count)::BIGINT AS event_count
FROM silver_ops_events
GROUP BY ALL
