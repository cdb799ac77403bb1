-- The metric rows of the five daily feeds, with the flag that tells filled from reported values.
SELECT site_id, date, 'orders' AS metric_name, orders::DOUBLE AS value,
    orders_was_missing AS was_missing
FROM silver_sales
UNION ALL
SELECT site_id, date, 'revenue', revenue, revenue_was_missing
FROM silver_sales
UNION ALL
SELECT site_id, date, 'traffic_visits', visits, visits_was_missing
FROM silver_web_traffic
UNION ALL
SELECT site_id, date, 'traffic_unique_visitors', unique_visitors, unique_visitors_was_missing
FROM silver_web_traffic
UNION ALL
SELECT site_id, date, 'avg_response_time_ms', avg_response_time_ms, avg_response_time_ms_was_missing
FROM silver_app_performance
UNION ALL
SELECT site_id, date, 'error_rate_pct', error_rate_pct, error_rate_pct_was_missing
FROM silver_app_performance
UNION ALL
SELECT site_id, date, 'marketing_spend', spend, spend_was_missing
FROM silver_marketing
UNION ALL
SELECT site_id, date, 'new_customers', new_customers, new_customers_was_missing
FROM silver_customers
UNION ALL
SELECT site_id, date, 'churned_customers', churned_customers, churned_customers_was_missing
FROM silver_customers
