-- The dated daily values that can be judged, with the mean of the values 10 to 2 rows earlier.
SELECT *, avg(value) OVER (series ROWS BETWEEN 10 PRECEDING AND 2 PRECEDING) AS baseline
FROM daily_metrics
WHERE date IS NOT NULL AND value IS NOT NULL
WINDOW series AS (PARTITION BY site_id, metric_name ORDER BY date)
QUALIFY row_number() OVER series > 10
