-- Every row of app_performance_daily with its cells typed. An unreadable cell is null.
WITH parsed AS (
    SELECT
        site_id,
        try_cast(regexp_extract(COLUMNS(['date', 'ingestion_date']),
            '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE),
        try_cast(regexp_extract(COLUMNS(['avg_response_time_ms', 'error_rate_pct']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM app_performance_daily
)
SELECT
    site_id,
    if(year(date) > 0, date, NULL) AS date,
    if(isfinite(avg_response_time_ms), avg_response_time_ms, NULL) AS avg_response_time_ms,
    if(isfinite(error_rate_pct), error_rate_pct, NULL) AS error_rate_pct,
    if(year(ingestion_date) > 0, ingestion_date, NULL) AS ingestion_date
FROM parsed
