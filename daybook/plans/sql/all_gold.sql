-- The eight gold tables stacked under their table name.
SELECT * RENAME (fact_name AS table_name) FROM gold_daily_facts
UNION ALL BY NAME SELECT 'fact_ops_events_daily' AS table_name, * FROM gold_fact_ops_events_daily
UNION ALL BY NAME SELECT 'fact_metric_daily' AS table_name, * FROM gold_fact_metric_daily
UNION ALL BY NAME SELECT 'dim_date' AS table_name, date FROM date_dimension
