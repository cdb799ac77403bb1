-- Event counts by type for every day of the calendar and every site with events in it.
WITH sites AS (SELECT DISTINCT site_id FROM silver_ops_events WHERE year(date) = 2025),
site_days AS (SELECT site_id, date FROM date_dimension, sites)
SELECT
    site_id,
    date,
    sum(if(event_type = 'deploy', event_count, 0))::BIGINT AS deploy_count,
    sum(if(event_type = 'incident', event_count, 0))::BIGINT AS incident_count,
    sum(if(event_type = 'config_change', event_count, 0))::BIGINT AS config_change_count,
    sum(if(event_type = 'scheduled_maintenance', event_count, 0))::BIGINT
        AS scheduled_maintenance_count,
    sum(if(event_type = 'unknown', event_count, 0))::BIGINT AS unknown_count,
    sum(if(
        event_type NOT IN (
            'deploy', 'incident', 'config_change', 'scheduled_maintenance', 'unknown'
        ),
        event_count, 0))::BIGINT AS other_count
FROM site_days LEFT JOIN silver_ops_events USING (site_id, date)
GROUP BY ALL
