-- Size, repeated keys and remaining nulls of each silver table.
WITH sizes AS (
    SELECT
        source,
        count(*) AS row_count,
        count(DISTINCT if(source = 'ops_events', [event_id], [site_id::VARCHAR, date::VARCHAR]))
            AS key_count,
        count(COLUMNS(* EXCLUDE (source)))
    FROM all_silver
    GROUP BY source
), counts AS (
    UNPIVOT sizes ON COLUMNS(* EXCLUDE (source, row_count)) INTO NAME counted VALUE amount
), checks AS (
    SELECT
        source,
        unnest(['non_empty', 'no_ingestion_date', 'unique_key']
            || ['no_null_' || name FOR name IN value_columns]) AS check_name,
        unnest(['site_id', NULL, 'key_count'] || value_columns) AS counted
    FROM feed_catalog
)
SELECT
    source,
    check_name,
    coalesce(if(check_name = 'non_empty', row_count, row_count - amount), 0) AS observed,
    if(check_name = 'non_empty', observed > 0, observed = 0) AS passed
FROM checks LEFT JOIN counts USING (source, counted)
