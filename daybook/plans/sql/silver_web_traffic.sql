-- The first arrival of each site and day, with missing values flagged and filled.
WITH kept AS (
    SELECT * FROM bronze_web_traffic
    QUALIFY row_number() OVER (
        PARTITION BY site_id, date ORDER BY ingestion_date, visits, unique_visitors) = 1
)
SELECT
    site_id,
    date,
    coalesce(visits, 0) AS visits,
    coalesce(unique_visitors, 0) AS unique_visitors,
    visits IS NULL AS visits_was_missing,
    unique_visitors IS NULL AS unique_visitors_was_missing
FROM kept
