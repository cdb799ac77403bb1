-- Each metric over all sites: rates are averaged and the rest are summed.
SELECT
    date,
    metric_name,
    if(metric_name IN ('avg_response_time_ms', 'error_rate_pct'), avg(value), sum(value)) AS value,
    count(*) AS site_count
FROM gold_fact_metric_daily
WHERE date IS NOT NULL AND value IS NOT NULL
GROUP BY date, metric_name
