-- Each daily value with its means over 7 and 28 calendar days, and the value a week earlier.
SELECT
    site_id, date, metric_name, value,
    avg(value) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS mean_7d,
    avg(value) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) AS mean_28d,
    max(value) OVER (series RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
        AS week_ago_value,
    value / nullif(week_ago_value, 0) AS week_ratio
FROM daily_metrics
WHERE date IS NOT NULL AND value IS NOT NULL
WINDOW series AS (PARTITION BY site_id, metric_name ORDER BY date)
