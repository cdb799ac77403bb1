-- Each series' reported values by weekday.
WITH days AS (
    SELECT *, avg(value) OVER (PARTITION BY site_id, metric_name) AS overall
    FROM reported_values JOIN date_dimension USING (date)
)
SELECT
    site_id, metric_name, day_of_week, day_name, is_weekend,
    count(*) AS day_count,
    avg(value) AS mean_value,
    if(max(overall) > 1e-6, avg(value) / max(overall), NULL) AS weekday_index
FROM days
GROUP BY ALL
