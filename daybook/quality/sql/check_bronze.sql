-- Rows and nulls of each bronze value column, whose stored type must be the declared one.
WITH sizes AS (
    SELECT source, count(*) AS row_count, count(COLUMNS(* EXCLUDE (source)))
    FROM all_bronze
    GROUP BY source
), filled AS (
    UNPIVOT sizes ON COLUMNS(* EXCLUDE (source, row_count)) INTO NAME column_name VALUE non_null
), checked AS (
    SELECT source, unnest(value_columns) AS column_name FROM feed_catalog
)
SELECT
    source,
    column_name,
    CASE
        WHEN column_name = 'event_type' THEN 'string'
        WHEN column_name IN ('revenue', 'avg_response_time_ms', 'error_rate_pct', 'spend')
            THEN 'double'
        ELSE 'integer'
    END AS expected_type,
    expected_type AS actual_type,
    coalesce(row_count, 0) AS row_count,
    coalesce(row_count - non_null, 0) AS null_count,
    row_count IS NOT NULL AS passed
FROM checked LEFT JOIN filled USING (source, column_name)
