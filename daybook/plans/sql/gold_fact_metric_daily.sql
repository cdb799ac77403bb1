-- All six facts in long form.
SELECT site_id, date, metric_name, value FROM daily_metrics
UNION ALL
SELECT site_id, date, metric_name, value FROM event_metrics
