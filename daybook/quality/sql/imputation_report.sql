-- The filled part of each site's daily metrics.
SELECT
    site_id,
    metric_name,
    count(*) AS row_count,
    count(*) FILTER (was_missing) AS missing_count,
    avg(was_missing::INTEGER) AS missing_share,
    coalesce(sum(value) FILTER (NOT was_missing), 0) AS reported_total,
    coalesce(sum(value) FILTER (was_missing), 0) AS filled_total
FROM daily_metrics
GROUP BY ALL
