-- Clean marketing rows in which missing spend takes the mean over all sites.
SELECT
    site_id,
    date,
    if(spend_was_missing, avg(spend) FILTER (NOT spend_was_missing) OVER (), spend) AS spend,
    spend_was_missing
FROM silver_marketing
