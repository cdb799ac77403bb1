-- The first reported day after each revenue episode that reaches the baseline of its first day.
SELECT
    episode.site_id,
    start_date,
    end_date,
    baseline,
    min(later.date) AS recovery_date,
    arg_min(later.revenue, later.date) AS recovery_revenue,
    (recovery_date - start_date)::INTEGER AS days_to_recover
FROM drop_episodes AS episode
JOIN daily_drops AS opening
    ON opening.site_id = episode.site_id AND opening.date = start_date
    AND opening.metric_name = episode.metric_name
LEFT JOIN silver_sales AS later
    ON later.site_id = episode.site_id AND later.date > end_date
    AND NOT later.revenue_was_missing AND later.revenue >= baseline - 1e-6
WHERE episode.metric_name = 'revenue'
GROUP BY episode.site_id, start_date, end_date, baseline
