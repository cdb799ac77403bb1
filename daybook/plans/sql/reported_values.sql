-- The dated values of the daily metrics that sites reported themselves.
SELECT site_id, date, metric_name, value
FROM daily_metrics
WHERE date IS NOT NULL AND NOT was_missing
