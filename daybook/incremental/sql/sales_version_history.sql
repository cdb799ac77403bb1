-- Each distinct state of a site's day, with the arrival dates between which it held.
WITH sent AS (
    SELECT * FROM bronze_sales
    WHERE date IS NOT NULL AND ingestion_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, date, ingestion_date
        ORDER BY orders DESC NULLS LAST, revenue DESC NULLS LAST) = 1
), versions AS (
    SELECT * FROM sent
    WINDOW timeline AS (PARTITION BY site_id, date ORDER BY ingestion_date)
    QUALIFY row_number() OVER timeline = 1
        OR orders IS DISTINCT FROM lag(orders) OVER timeline
        OR revenue IS DISTINCT FROM lag(revenue) OVER timeline
)
SELECT
    site_id,
    date,
    (row_number() OVER succession)::INTEGER AS version_no,
    orders,
    revenue,
    ingestion_date AS valid_from,
    lead(ingestion_date) OVER succession AS valid_to
FROM versions
WINDOW succession AS (PARTITION BY site_id, date ORDER BY ingestion_date)
