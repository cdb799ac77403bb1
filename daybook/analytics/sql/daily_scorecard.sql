-- The dated daily facts side by side.
WITH side_by_side AS (
    SELECT site_id, date, max(COLUMNS(* EXCLUDE (fact_name, site_id, date)))
    FROM gold_daily_facts
    WHERE date IS NOT NULL
    GROUP BY site_id, date
)
SELECT
    *,
    orders / nullif(visits, 0) AS conversion_rate,
    revenue / nullif(orders, 0) AS order_value,
    spend / nullif(new_customers, 0) AS cost_per_new_customer
FROM side_by_side
