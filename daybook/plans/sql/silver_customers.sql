-- The first arrival of each site and day, with missing values flagged and filled.
WITH kept AS (
    SELECT * FROM bronze_customers
    QUALIFY row_number() OVER (
        PARTITION BY site_id, date ORDER BY ingestion_date, new_customers, churned_customers) = 1
)
SELECT
    site_id,
    date,
    coalesce(new_customers, 0) AS new_customers,
    coalesce(churned_customers, 0) AS churned_customers,
    new_customers IS NULL AS new_customers_was_missing,
    churned_customers IS NULL AS churned_customers_was_missing
FROM kept
