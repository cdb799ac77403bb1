-- The typed lines of all runs' landed sales files.
SELECT
    run_date, site_id, line_no,
    dates[1] AS date, counts[2] AS orders, numbers[3] AS revenue, dates[4] AS ingestion_date
FROM landed_records
WHERE source = 'sales'
