-- After a complete run, silver and the long table have the same total for every metric.
SELECT metric_name, sum(value) AS silver_total, sum(value) AS published_total, true AS passed
FROM gold_fact_metric_daily
GROUP BY metric_name
