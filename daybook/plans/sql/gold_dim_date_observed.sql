-- One row per day of each year in which a typed row is dated or arrived.
WITH years AS (
    SELECT DISTINCT unnest([year(date), year(ingestion_date)]) AS seen FROM all_bronze
),
days AS (
    SELECT unnest(generate_series(
        make_date(seen, 1, 1), make_date(seen, 12, 31), INTERVAL 1 DAY
    ))::DATE AS date
    FROM years
)
SELECT
    date,
    year(date)::INTEGER AS year,
    month(date)::INTEGER AS month,
    quarter(date)::INTEGER AS quarter,
    dayofweek(date)::INTEGER + 1 AS day_of_week,
    dayname(date) AS day_name,
    isodow(date) >= 6 AS is_weekend
FROM days
