-- The share of changes with an incident at the same site on the same or the next day.
WITH changes AS (
    SELECT *, EXISTS (
        FROM incident_days
        WHERE incident_days.site_id = clean.site_id AND incident_date - clean.date IN (0, 1)
    ) AS failed
    FROM silver_ops_events AS clean
    WHERE event_type IN ('deploy', 'config_change') AND date IS NOT NULL
)
SELECT
    site_id,
    date_trunc('month', date)::DATE AS month_start,
    event_type,
    count(*) AS change_count,
    count(*) FILTER (failed) AS failed_count,
    avg(failed::INTEGER) AS failure_rate
FROM changes
GROUP BY ALL
