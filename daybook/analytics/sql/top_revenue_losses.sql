-- Each month's ten revenue drops with the greatest shortfall.
SELECT
    date_trunc('month', date)::DATE AS month_start,
    (row_number() OVER (
        PARTITION BY month_start ORDER BY round(baseline - value, 4) DESC, date, site_id))::INTEGER
        AS loss_rank,
    site_id,
    date,
    value AS revenue,
    baseline,
    baseline - value AS shortfall
FROM daily_drops
WHERE metric_name = 'revenue'
QUALIFY loss_rank <= 10
