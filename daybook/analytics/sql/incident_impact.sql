-- Each daily metric 10 to 2 days before an incident, and on its day and the two after.
SELECT
    site_id,
    incident_date,
    metric_name,
    (count(value) FILTER (date <= incident_date - 2))::INTEGER AS before_days,
    avg(value) FILTER (date <= incident_date - 2) AS before_mean,
    (count(value) FILTER (date >= incident_date))::INTEGER AS during_days,
    avg(value) FILTER (date >= incident_date) AS during_mean,
    if(before_mean > 1e-6, during_mean / before_mean, NULL) AS ratio
FROM incident_days JOIN daily_metrics USING (site_id)
WHERE date BETWEEN incident_date - 10 AND incident_date + 2
GROUP BY site_id, incident_date, metric_name
HAVING before_days > 0 AND during_days > 0
