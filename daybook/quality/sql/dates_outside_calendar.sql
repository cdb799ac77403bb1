-- The metric rows whose date is null or not in the calendar.
SELECT metric_name, date, count(*) AS row_count, min(site_id) AS first_site_id
FROM gold_fact_metric_daily ANTI JOIN date_dimension USING (date)
GROUP BY ALL
