-- Every row of customers_daily with its cells typed. An unreadable cell is null.
WITH parsed AS (
    SELECT
        site_id,
        try_cast(regexp_extract(COLUMNS(['date', 'ingestion_date']),
            '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE),
        try_cast(regexp_extract(COLUMNS(['new_customers', 'churned_customers']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM customers_daily
)
SELECT
    site_id,
    if(year(date) > 0, date, NULL) AS date,
    if(new_customers = floor(new_customers), try_cast(new_customers AS INTEGER), NULL)
        AS new_customers,
    if(churned_customers = floor(churned_customers), try_cast(churned_customers AS INTEGER), NULL)
        AS churned_customers,
    if(year(ingestion_date) > 0, ingestion_date, NULL) AS ingestion_date
FROM parsed
