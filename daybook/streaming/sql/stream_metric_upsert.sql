-- Upserting the daily feeds as they arrive ends in the same metric rows as a full rebuild.
SELECT site_id, date, metric_name, value FROM daily_metrics
