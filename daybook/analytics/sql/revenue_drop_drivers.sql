-- On each day of a revenue drop, the three reported metrics furthest from their own baseline.
WITH revenue_drops AS (SELECT site_id, date FROM daily_drops WHERE metric_name = 'revenue')
SELECT
    site_id,
    date,
    (row_number() OVER (
        PARTITION BY site_id, date
        ORDER BY round(abs(value / baseline - 1), 9) DESC, metric_name))::INTEGER AS driver_rank,
    metric_name,
    value,
    baseline,
    value / baseline AS ratio
FROM daily_baselines JOIN revenue_drops USING (site_id, date)
WHERE metric_name != 'revenue' AND NOT was_missing AND baseline > 1e-6
QUALIFY driver_rank <= 3
