-- The runs of drops on consecutive calendar days.
WITH marked AS (
    SELECT *, if(lag(date) OVER (PARTITION BY site_id, metric_name ORDER BY date) = date - 1,
        NULL, date) AS opens
    FROM daily_drops
), assigned AS (
    SELECT *, max(opens) OVER (PARTITION BY site_id, metric_name ORDER BY date) AS start_date
    FROM marked
)
SELECT
    site_id,
    metric_name,
    start_date,
    max(date) AS end_date,
    count(*)::INTEGER AS day_count,
    min(value) AS lowest_value,
    sum(baseline - value) AS shortfall
FROM assigned
GROUP BY ALL
