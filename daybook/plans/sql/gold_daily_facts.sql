-- The five daily fact tables, stacked.
SELECT 'fact_sales_daily' AS fact_name, site_id, date, orders, revenue
FROM silver_sales
UNION ALL BY NAME
SELECT 'fact_traffic_daily' AS fact_name, site_id, date, visits, unique_visitors
FROM silver_web_traffic
UNION ALL BY NAME
SELECT 'fact_performance_daily' AS fact_name, site_id, date, avg_response_time_ms, error_rate_pct
FROM silver_app_performance
UNION ALL BY NAME
SELECT 'fact_marketing_daily' AS fact_name, site_id, date, spend
FROM silver_marketing
UNION ALL BY NAME
SELECT 'fact_customers_daily' AS fact_name, site_id, date, new_customers, churned_customers
FROM silver_customers
