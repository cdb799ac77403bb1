-- The runs of absent days between two present days of a site's daily feed.
WITH present AS (
    SELECT DISTINCT source, site_id, date
    FROM all_bronze
    WHERE source != 'ops_events' AND year(date) = 2025
)
SELECT
    source,
    site_id,
    date + 1 AS gap_start,
    lead(date) OVER (PARTITION BY source, site_id ORDER BY date) - 1 AS gap_end,
    (gap_end - date)::INTEGER AS missing_days
FROM present
QUALIFY missing_days > 0
