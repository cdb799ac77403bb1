-- Per site and rule, the days on which reported values can't be true.
WITH days AS (
    SELECT
        site_id,
        date,
        max(value) FILTER (metric_name = 'orders') AS orders,
        max(value) FILTER (metric_name = 'revenue') AS revenue,
        max(value) FILTER (metric_name = 'traffic_visits') AS visits,
        max(value) FILTER (metric_name = 'traffic_unique_visitors') AS visitors,
        max(value) FILTER (metric_name = 'error_rate_pct') AS error_rate
    FROM reported_values
    GROUP BY site_id, date
),
breaches AS (
    SELECT site_id, date, 'negative_' || metric_name AS rule FROM reported_values WHERE value < 0
    UNION ALL
    SELECT site_id, date, 'error_rate_above_100' FROM days WHERE error_rate > 100
    UNION ALL
    SELECT site_id, date, 'more_visitors_than_visits' FROM days WHERE visitors > visits
    UNION ALL
    SELECT site_id, date, 'more_orders_than_visits' FROM days WHERE orders > visits
    UNION ALL
    SELECT site_id, date, 'revenue_without_orders' FROM days WHERE revenue > 0 AND orders = 0
)
SELECT site_id, rule, count(*) AS day_count, min(date) AS first_date, max(date) AS last_date
FROM breaches
GROUP BY site_id, rule
