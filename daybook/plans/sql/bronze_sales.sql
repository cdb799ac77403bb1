-- Every row of sales_daily with its cells typed. An unreadable cell is null.
WITH parsed AS (
    SELECT
        site_id,
        try_cast(regexp_extract(COLUMNS(['date', 'ingestion_date']),
            '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE),
        try_cast(regexp_extract(COLUMNS(['orders', 'revenue']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM sales_daily
)
SELECT
    site_id,
    if(year(date) > 0, date, NULL) AS date,
    if(orders = floor(orders), try_cast(orders AS INTEGER), NULL) AS orders,
    if(isfinite(revenue), revenue, NULL) AS revenue,
    if(year(ingestion_date) > 0, ingestion_date, NULL) AS ingestion_date
FROM parsed
