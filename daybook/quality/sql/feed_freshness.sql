-- Each site's last day in each daily feed up to the current day. Six days behind is stale.
WITH expected AS (
    SELECT DISTINCT
        site_id,
        unnest(['sales', 'web_traffic', 'app_performance', 'marketing', 'customers']) AS source
    FROM all_bronze
    WHERE all_bronze.source != 'ops_events'
),
feed_ends AS (
    SELECT max(date) AS day, cume_dist() OVER (ORDER BY max(date)) AS share
    FROM all_bronze
    WHERE source != 'ops_events' AND date IS NOT NULL
    GROUP BY site_id, source
),
current_day AS (SELECT min(day) AS day FROM feed_ends WHERE share >= 0.75),
latest AS (
    SELECT site_id, source, max(date) AS last_date
    FROM all_bronze
    WHERE date <= (SELECT day FROM current_day)
    GROUP BY site_id, source
)
SELECT
    site_id,
    source,
    last_date,
    (current_day.day - last_date)::INTEGER AS days_behind,
    coalesce(days_behind > 5, true) AS is_stale
FROM expected
LEFT JOIN latest USING (site_id, source)
CROSS JOIN current_day
