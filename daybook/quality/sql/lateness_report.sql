-- The rows of each source by their delay in days.
WITH delays AS (
    SELECT source, (ingestion_date - date)::INTEGER AS delay_days, count(*) AS row_count
    FROM all_bronze
    GROUP BY ALL
)
SELECT
    *,
    sum(row_count) OVER (PARTITION BY source ORDER BY delay_days)
        / sum(row_count) OVER (PARTITION BY source) AS cumulative_share
FROM delays
WHERE delay_days IS NOT NULL
UNION ALL
SELECT *, NULL FROM delays WHERE delay_days IS NULL
