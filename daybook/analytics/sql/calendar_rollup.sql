-- Each series by month, quarter and year of the calendar.
WITH periods AS (
    SELECT *, unnest(['month', 'quarter', 'year']) AS period_type
    FROM gold_fact_metric_daily SEMI JOIN date_dimension USING (date)
    WHERE value IS NOT NULL
)
SELECT
    site_id,
    metric_name,
    period_type,
    date_trunc(period_type, date)::DATE AS period_start,
    count(*) AS day_count,
    sum(value) AS total_value,
    avg(value) AS mean_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM periods
GROUP BY ALL
