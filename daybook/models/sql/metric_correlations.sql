-- How each metric correlates with the same site's revenue 0 to 3 days later.
WITH revenue AS (
    SELECT site_id, date AS revenue_date, value AS revenue, unnest([0, 1, 2, 3]) AS lag_days
    FROM reported_values
    WHERE metric_name = 'revenue'
)
SELECT
    revenue.site_id,
    metric_name,
    lag_days,
    count(*) AS pair_count,
    if(min(value) < max(value) AND min(revenue) < max(revenue), corr(value, revenue), NULL)
        AS correlation
FROM reported_values
JOIN revenue ON revenue.site_id = reported_values.site_id AND date = revenue_date - lag_days
WHERE metric_name != 'revenue'
GROUP BY ALL
HAVING pair_count >= 30
