-- Each metric's coverage and range of values.
SELECT
    metric_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_values,
    count(DISTINCT site_id) AS site_count,
    count(DISTINCT date) AS date_count,
    min(date) AS first_date,
    max(date) AS last_date,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value
FROM gold_fact_metric_daily
GROUP BY metric_name
