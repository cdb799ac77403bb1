-- The business keys with more than one typed row.
SELECT
    source,
    if(source = 'ops_events', NULL, typed.site_id) AS site_id,
    if(source = 'ops_events', NULL, typed.date) AS date,
    event_id,
    count(*) AS row_count,
    count(DISTINCT ingestion_date) AS arrival_dates,
    count(DISTINCT (
        typed.site_id, typed.date, orders, revenue, visits, unique_visitors, avg_response_time_ms,
        error_rate_pct, spend, new_customers, churned_customers, event_type, event_count
    )) AS variants
FROM all_bronze AS typed
GROUP BY 1, 2, 3, 4
HAVING row_count > 1
