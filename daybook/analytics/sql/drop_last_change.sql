-- Each revenue drop with the site's latest change on or before its date.
WITH changes AS (SELECT * FROM silver_ops_events WHERE event_type IN ('deploy', 'config_change'))
SELECT
    drops.site_id,
    drops.date,
    value AS revenue,
    event_id AS change_id,
    event_type AS change_type,
    changes.date AS change_date,
    (drops.date - changes.date)::INTEGER AS days_since
FROM daily_drops AS drops
LEFT JOIN changes ON changes.site_id = drops.site_id AND changes.date <= drops.date
WHERE metric_name = 'revenue'
QUALIFY row_number() OVER (
    PARTITION BY drops.site_id, drops.date ORDER BY changes.date DESC, event_id DESC NULLS LAST) = 1
