-- The drops in revenue that was reported at most five days late.
WITH kept AS (
    SELECT * FROM bronze_sales
    WHERE revenue IS NOT NULL AND ingestion_date - date <= 5
    QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY ingestion_date, revenue) = 1
)
SELECT site_id, date, revenue,
    avg(revenue) OVER (site ROWS BETWEEN 10 PRECEDING AND 2 PRECEDING) AS baseline
FROM kept
WINDOW site AS (PARTITION BY site_id ORDER BY date)
QUALIFY row_number() OVER site > 10 AND 0.85 * baseline - revenue > 1e-6
