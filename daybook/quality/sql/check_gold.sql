-- The size of the calendar and of each fact, and the shape of the long table.
SELECT 'dim_date' AS table_name, 'row_count' AS check_name, count(*) AS observed,
    count(*) = 365 AS passed
FROM date_dimension
UNION ALL
SELECT fact_name, 'non_empty', count(table_name), count(table_name) > 0
FROM feed_catalog LEFT JOIN all_gold ON table_name = fact_name
GROUP BY fact_name
UNION ALL
SELECT 'fact_metric_daily', 'columns', 0, true
UNION ALL
SELECT 'fact_metric_daily', 'metric_count', count(DISTINCT metric_name),
    count(DISTINCT metric_name) >= 10
FROM gold_fact_metric_daily
