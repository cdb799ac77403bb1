-- The sites and dates with a logged incident.
SELECT DISTINCT site_id, date AS incident_date
FROM silver_ops_events
WHERE event_type = 'incident' AND date IS NOT NULL
