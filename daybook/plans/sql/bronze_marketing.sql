-- Every row of marketing_spend_daily with its cells typed. An unreadable cell is null.
WITH parsed AS (
    SELECT
        site_id,
        try_cast(regexp_extract(COLUMNS(['date', 'ingestion_date']),
            '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE),
        try_cast(regexp_extract(COLUMNS(['spend']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM marketing_spend_daily
)
SELECT
    site_id,
    if(year(date) > 0, date, NULL) AS date,
    if(isfinite(spend), spend, NULL) AS spend,
    if(year(ingestion_date) > 0, ingestion_date, NULL) AS ingestion_date
FROM parsed
