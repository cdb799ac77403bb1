-- The latest record of each site's day, and whether its records ever disagreed.
SELECT *, count(DISTINCT (orders, revenue)) OVER (PARTITION BY site_id, date) > 1 AS was_corrected
FROM bronze_sales
WHERE date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, date
    ORDER BY ingestion_date DESC NULLS LAST, orders DESC NULLS LAST, revenue DESC NULLS LAST) = 1
