-- Each site's cumulative net gain of customers and its distance from the peak so far.
WITH running AS (
    SELECT
        site_id,
        date,
        new_customers::BIGINT - churned_customers AS net_change,
        (sum(net_change) OVER (PARTITION BY site_id ORDER BY date))::BIGINT AS running_net
    FROM silver_customers
    WHERE date IS NOT NULL
)
SELECT *, max(running_net) OVER (PARTITION BY site_id ORDER BY date) - running_net AS below_peak
FROM running
