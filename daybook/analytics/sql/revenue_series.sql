-- Published revenue, numbered from 0 by date and site.
SELECT row_number() OVER (ORDER BY date, site_id) - 1 AS row_no, date, site_id, revenue AS value
FROM silver_sales
