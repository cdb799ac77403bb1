-- How many of each day's active sites reported each daily feed on time, late or never.
WITH reports AS (
    SELECT source, site_id, date, coalesce(min(ingestion_date) <= date, false) AS on_time
    FROM all_bronze
    WHERE source != 'ops_events' AND year(date) = 2025
    GROUP BY source, site_id, date
), spans AS (
    SELECT site_id, min(date) AS first_day, max(date) AS last_day FROM reports GROUP BY site_id
)
SELECT
    source,
    date,
    count(spans.site_id) AS active_sites,
    count(*) FILTER (on_time) AS on_time_sites,
    count(*) FILTER (NOT on_time) AS late_sites,
    count(spans.site_id) FILTER (on_time IS NULL) AS absent_sites
FROM date_dimension
JOIN feed_catalog ON source != 'ops_events'
LEFT JOIN spans ON date BETWEEN first_day AND last_day
LEFT JOIN reports USING (source, site_id, date)
GROUP BY ALL
