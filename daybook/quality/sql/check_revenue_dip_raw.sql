-- Whether each site's reported revenue dips at position 200 of its dated rows, counted from 0.
WITH kept AS (
    SELECT * FROM bronze_sales
    WHERE date IS NOT NULL AND revenue IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY ingestion_date, revenue) = 1
), series AS (
    SELECT site_id, list(date ORDER BY date) AS dates, list(revenue ORDER BY date) AS revenues
    FROM kept
    GROUP BY site_id
)
SELECT
    site_id,
    coalesce(len(dates), 0) AS day_count,
    dates[201] AS dip_date,
    revenues[201] AS dip_value,
    if(day_count > 200, list_avg(revenues[191:199]), NULL) AS baseline,
    coalesce(0.85 * baseline - dip_value > 1e-6, false) AS passed
FROM (SELECT DISTINCT site_id FROM sales_daily) LEFT JOIN series USING (site_id)
