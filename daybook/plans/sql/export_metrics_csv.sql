-- The long table at the precision of the feeds.
WITH values_to_round AS (
    SELECT
        * REPLACE (if(metric_name = 'error_rate_pct' AND value < 0, 0, value) AS value),
        CASE metric_name
            WHEN 'revenue' THEN 100
            WHEN 'marketing_spend' THEN 100
            WHEN 'avg_response_time_ms' THEN 10
            WHEN 'error_rate_pct' THEN 1000
            ELSE 1
        END AS steps
    FROM gold_fact_metric_daily
)
SELECT site_id, date, metric_name,
    sign(value) * floor((abs(value) + 1e-7) * steps + 0.5) / steps AS value
FROM values_to_round
