-- The first arrival of each site and day, with missing values flagged and filled.
WITH kept AS (
    SELECT * FROM bronze_sales
    QUALIFY row_number() OVER (
        PARTITION BY site_id, date ORDER BY ingestion_date, orders, revenue) = 1
)
SELECT
    site_id,
    date,
    coalesce(orders, 0) AS orders,
    coalesce(revenue, avg(revenue) OVER site) AS revenue,
    orders IS NULL AS orders_was_missing,
    revenue IS NULL AS revenue_was_missing
FROM kept
WINDOW site AS (PARTITION BY site_id)
