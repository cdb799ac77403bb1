-- The first arrival of each site and day, with missing values flagged and filled.
WITH kept AS (
    SELECT * FROM bronze_marketing
    QUALIFY row_number() OVER (
        PARTITION BY site_id, date ORDER BY ingestion_date, spend) = 1
)
SELECT
    site_id,
    date,
    coalesce(spend, avg(spend) OVER site) AS spend,
    spend IS NULL AS spend_was_missing
FROM kept
WINDOW site AS (PARTITION BY site_id)
