-- Rows, distinct dates and the sum of all measures in each table of a daily run.
WITH tables AS (
    SELECT unnest(['bronze', 'silver', 'gold']) AS layer,
        unnest([source, source, fact_name]) AS table_name
    FROM feed_catalog
    UNION ALL VALUES ('gold', 'dim_date'), ('gold', 'fact_metric_daily')
), stored AS (
    SELECT 'bronze' AS layer, source AS table_name, * FROM all_bronze
    UNION ALL BY NAME SELECT 'silver' AS layer, source AS table_name, * FROM all_silver
    UNION ALL BY NAME SELECT 'gold' AS layer, * FROM all_gold
)
SELECT
    layer,
    table_name,
    count(stored.layer) AS row_count,
    count(DISTINCT date) AS date_count,
    sum(list_sum([
        orders, revenue, visits, unique_visitors, avg_response_time_ms, error_rate_pct, spend,
        new_customers, churned_customers, event_count, value
    ])) AS measure_total
FROM tables LEFT JOIN stored USING (layer, table_name)
GROUP BY ALL
