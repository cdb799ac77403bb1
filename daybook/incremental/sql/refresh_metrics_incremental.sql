-- The metric rows that arrivals after 2025-12-24 add or change. The first arrival of a key wins,
-- so the old table holds exactly the clean rows whose key had arrived by then.
WITH early AS (
    SELECT * FROM all_bronze WHERE ingestion_date <= DATE '2025-12-24'
), early_keys AS (
    SELECT DISTINCT site_id, date, unnest(value_columns) AS measure
    FROM early JOIN feed_catalog USING (source)
), old_readings AS (
    SELECT daily_metrics.*
    FROM daily_metrics JOIN early_keys
        ON daily_metrics.site_id = early_keys.site_id
        AND daily_metrics.date IS NOT DISTINCT FROM early_keys.date
        AND regexp_replace(metric_name, '^(traffic|marketing)_', '') = measure
), old_table AS (
    SELECT
        site_id,
        date,
        metric_name,
        if(was_missing AND metric_name IN
                ('revenue', 'avg_response_time_ms', 'error_rate_pct', 'marketing_spend'),
            avg(value) FILTER (NOT was_missing) OVER (PARTITION BY site_id, metric_name),
            value) AS value
    FROM old_readings
    UNION ALL
    SELECT site_id, date, 'ops_events_' || event_type, sum(event_count)::DOUBLE
    FROM silver_ops_events AS clean
    SEMI JOIN early ON source = 'ops_events' AND clean.event_id IS NOT DISTINCT FROM early.event_id
    GROUP BY ALL
)
SELECT
    after.site_id,
    after.date,
    after.metric_name,
    if(before.site_id IS NULL, 'inserted', 'updated') AS change_type,
    before.value AS old_value,
    after.value AS new_value
FROM gold_fact_metric_daily AS after
LEFT JOIN old_table AS before
    ON after.site_id = before.site_id
    AND after.date IS NOT DISTINCT FROM before.date
    AND after.metric_name = before.metric_name
WHERE change_type = 'inserted'
    OR abs(old_value - new_value) > 1e-6
    OR (old_value IS NULL) != (new_value IS NULL)
