-- Whether each site's published revenue dips at position 200 of its dated rows, counted from 0.
WITH sites AS (
    SELECT
        site_id,
        count(date) AS day_count,
        list(date ORDER BY date) FILTER (date IS NOT NULL) AS dates,
        list(revenue ORDER BY date) FILTER (date IS NOT NULL) AS revenues
    FROM silver_sales
    GROUP BY site_id
)
SELECT
    site_id,
    day_count,
    dates[201] AS dip_date,
    revenues[201] AS dip_value,
    if(day_count > 200, list_avg(revenues[191:199]), NULL) AS baseline,
    coalesce(0.85 * baseline - dip_value > 1e-6, false) AS passed
FROM sites
