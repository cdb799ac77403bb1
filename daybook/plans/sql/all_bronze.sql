-- The six bronze tables stacked under their source name.
SELECT 'sales' AS source, * FROM bronze_sales
UNION ALL BY NAME SELECT 'web_traffic' AS source, * FROM bronze_web_traffic
UNION ALL BY NAME SELECT 'app_performance' AS source, * FROM bronze_app_performance
UNION ALL BY NAME SELECT 'marketing' AS source, * FROM bronze_marketing
UNION ALL BY NAME SELECT 'customers' AS source, * FROM bronze_customers
UNION ALL BY NAME SELECT 'ops_events' AS source, * FROM bronze_ops_events
