-- The daily values that lie below 85% of their baseline.
SELECT site_id, date, metric_name, value, baseline
FROM daily_baselines
WHERE 0.85 * baseline - value > 1e-6
