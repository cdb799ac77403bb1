-- One row per day of the reporting year. Days of the week count from 1 for Sunday.
SELECT
    day::DATE AS date,
    year(day)::INTEGER AS year,
    month(day)::INTEGER AS month,
    quarter(day)::INTEGER AS quarter,
    dayofweek(day)::INTEGER + 1 AS day_of_week,
    dayname(day) AS day_name,
    isodow(day) >= 6 AS is_weekend
FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(day)
