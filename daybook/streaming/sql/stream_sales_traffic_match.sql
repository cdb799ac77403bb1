-- The days that both sales and traffic reported at most five days late.
WITH sales AS (
    SELECT * FROM bronze_sales
    WHERE ingestion_date - date <= 5
    QUALIFY row_number() OVER (
        PARTITION BY site_id, date ORDER BY ingestion_date, orders, revenue) = 1
), traffic AS (
    SELECT * FROM bronze_web_traffic
    WHERE ingestion_date - date <= 5
    QUALIFY row_number() OVER (
        PARTITION BY site_id, date ORDER BY ingestion_date, visits, unique_visitors) = 1
)
SELECT
    site_id, date, orders, visits,
    greatest(sales.ingestion_date, traffic.ingestion_date) AS complete_on,
    orders / nullif(visits, 0) AS conversion_rate
FROM sales JOIN traffic USING (site_id, date)
