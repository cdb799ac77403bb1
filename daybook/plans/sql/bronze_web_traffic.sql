-- Every row of web_traffic_daily with its cells typed. An unreadable cell is null.
WITH parsed AS (
    SELECT
        site_id,
        try_cast(regexp_extract(COLUMNS(['date', 'ingestion_date']),
            '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE),
        try_cast(regexp_extract(COLUMNS(['visits', 'unique_visitors']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM web_traffic_daily
)
SELECT
    site_id,
    if(year(date) > 0, date, NULL) AS date,
    if(visits = floor(visits), try_cast(visits AS INTEGER), NULL) AS visits,
    if(unique_visitors = floor(unique_visitors), try_cast(unique_visitors AS INTEGER), NULL)
        AS unique_visitors,
    if(year(ingestion_date) > 0, ingestion_date, NULL) AS ingestion_date
FROM parsed
