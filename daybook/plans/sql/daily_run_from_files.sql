-- The long table made from the newest run's landed files.
WITH newest AS (
    SELECT * FROM landed_records WHERE run_date = (SELECT max(run_date) FROM feed_files)
), daily AS (
    SELECT
        source, site_id,
        dates[1] AS date,
        dates[if(source = 'marketing', 3, 4)] AS ingestion_date,
        if(source IN ('app_performance', 'marketing'), numbers[2], counts[2]) AS first_measure,
        CASE
            WHEN source IN ('sales', 'app_performance') THEN numbers[3]
            WHEN source != 'marketing' THEN counts[3]
        END AS second_measure
    FROM newest
    WHERE source != 'ops_events'
    QUALIFY row_number() OVER (
        PARTITION BY source, site_id, date
        ORDER BY ingestion_date, first_measure, second_measure) = 1
), metrics(source, is_first, metric_name, takes_mean) AS (
    VALUES
        ('sales', true, 'orders', false),
        ('sales', false, 'revenue', true),
        ('web_traffic', true, 'traffic_visits', false),
        ('web_traffic', false, 'traffic_unique_visitors', false),
        ('app_performance', true, 'avg_response_time_ms', true),
        ('app_performance', false, 'error_rate_pct', true),
        ('marketing', true, 'marketing_spend', true),
        ('customers', true, 'new_customers', false),
        ('customers', false, 'churned_customers', false)
), readings AS (
    SELECT *, if(is_first, first_measure, second_measure) AS reading
    FROM daily JOIN metrics USING (source)
), kept_events AS (
    SELECT site_id, dates[2] AS date, texts[3] AS event_type, counts[4] AS event_count
    FROM newest
    WHERE source = 'ops_events'
    QUALIFY row_number() OVER (
        PARTITION BY texts[1] ORDER BY dates[5], site_id, date, event_type, event_count) = 1
)
SELECT site_id, date, metric_name,
    coalesce(reading, if(takes_mean, avg(reading) OVER (PARTITION BY site_id, metric_name), 0))
        AS value
FROM readings
UNION ALL
SELECT site_id, date, 'ops_events_' || coalesce(event_type, 'unknown'),
    coalesce(sum(event_count), 0)::DOUBLE
FROM kept_events
GROUP BY ALL
