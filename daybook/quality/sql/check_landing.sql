-- How many files each site delivered for each run and source.
WITH expected AS (
    SELECT *
    FROM feed_catalog,
        (SELECT DISTINCT run_date FROM feed_files),
        (SELECT DISTINCT site_id FROM feed_files)
)
SELECT run_date, site_id, source, count(file_id) AS deliveries, count(file_id) > 0 AS passed
FROM expected LEFT JOIN feed_files USING (run_date, site_id, file_name)
GROUP BY ALL
