-- The six silver tables stacked under their source name.
SELECT 'sales' AS source, * FROM silver_sales
UNION ALL BY NAME SELECT 'web_traffic' AS source, * FROM silver_web_traffic
UNION ALL BY NAME SELECT 'app_performance' AS source, * FROM silver_app_performance
UNION ALL BY NAME SELECT 'marketing' AS source, * FROM silver_marketing
UNION ALL BY NAME SELECT 'customers' AS source, * FROM silver_customers
UNION ALL BY NAME SELECT 'ops_events' AS source, * FROM silver_ops_events
