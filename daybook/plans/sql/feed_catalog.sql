-- Each source with its file name, its fact table and the columns between date and ingestion_date.
SELECT
    *,
    if(source = 'ops_events', ['event_id', 'date'], ['date']) || value_columns || ['ingestion_date']
        AS expected_header
FROM (VALUES
    ('sales', 'sales_daily.csv', 'fact_sales_daily', ['orders', 'revenue']),
    ('web_traffic', 'web_traffic_daily.csv', 'fact_traffic_daily', ['visits', 'unique_visitors']),
    ('app_performance', 'app_performance_daily.csv', 'fact_performance_daily',
        ['avg_response_time_ms', 'error_rate_pct']),
    ('marketing', 'marketing_spend_daily.csv', 'fact_marketing_daily', ['spend']),
    ('customers', 'customers_daily.csv', 'fact_customers_daily',
        ['new_customers', 'churned_customers']),
    ('ops_events', 'ops_events.csv', 'fact_ops_events_daily', ['event_type', 'event_count'])
) AS feeds(source, file_name, fact_name, value_columns)
