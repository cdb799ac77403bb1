-- How often each site sent each text that holds something and yet can't be typed.
WITH texts AS (
    SELECT 'sales' AS source, * FROM sales_daily
    UNION ALL BY NAME SELECT 'web_traffic' AS source, * FROM web_traffic_daily
    UNION ALL BY NAME SELECT 'app_performance' AS source, * FROM app_performance_daily
    UNION ALL BY NAME SELECT 'marketing' AS source, * FROM marketing_spend_daily
    UNION ALL BY NAME SELECT 'customers' AS source, * FROM customers_daily
    UNION ALL BY NAME
    SELECT 'ops_events' AS source, * EXCLUDE (event_id, event_type) FROM ops_events
), cells AS (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (source, site_id)) INTO NAME column_name VALUE raw_value
), parsed AS (
    SELECT
        *,
        try_cast(regexp_extract(raw_value, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS day,
        try_cast(regexp_extract(raw_value, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DOUBLE) AS x,
        CASE
            WHEN column_name IN ('date', 'ingestion_date') THEN year(day) > 0
            WHEN column_name IN ('revenue', 'avg_response_time_ms', 'error_rate_pct', 'spend')
                THEN isfinite(x)
            ELSE x = floor(x) AND try_cast(x AS INTEGER) IS NOT NULL
        END AS readable
    FROM cells
)
SELECT source, site_id, column_name, raw_value, count(*) AS cell_count
FROM parsed
WHERE trim(raw_value, ' ') != '' AND readable IS NOT TRUE
GROUP BY ALL
