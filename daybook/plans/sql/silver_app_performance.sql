-- The first arrival of each site and day, with missing values flagged and filled.
WITH kept AS (
    SELECT * FROM bronze_app_performance
    QUALIFY row_number() OVER (
        PARTITION BY site_id, date
        ORDER BY ingestion_date, avg_response_time_ms, error_rate_pct) = 1
)
SELECT
    site_id,
    date,
    coalesce(avg_response_time_ms, avg(avg_response_time_ms) OVER site) AS avg_response_time_ms,
    coalesce(error_rate_pct, avg(error_rate_pct) OVER site) AS error_rate_pct,
    avg_response_time_ms IS NULL AS avg_response_time_ms_was_missing,
    error_rate_pct IS NULL AS error_rate_pct_was_missing
FROM kept
WINDOW site AS (PARTITION BY site_id)
