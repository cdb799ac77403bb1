-- The event fact as metric rows.
SELECT site_id, date, 'ops_events_' || event_type AS metric_name, event_count::DOUBLE AS value
FROM gold_fact_ops_events_daily
