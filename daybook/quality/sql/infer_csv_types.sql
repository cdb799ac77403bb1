-- The narrowest type that fits all values in each column of each routed file.
WITH cells AS (
    SELECT file_id, line_no, unnest(cells) AS cell,
        unnest(generate_series(1, len(cells)))::INTEGER AS column_no
    FROM file_lines
), typed AS (
    SELECT
        file_id,
        column_no,
        trim(cell, ' ') AS text,
        regexp_full_match(text, '[+-]?\d{1,18}') AS is_bigint,
        regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false) AS is_double,
        regexp_full_match(text, '\d{4}-\d\d-\d\d')
            AND coalesce(year(try_cast(text AS DATE)) > 0, false) AS is_date
    FROM cells
    WHERE line_no > 0 AND text != ''
)
SELECT
    file_id,
    column_no,
    cell AS column_name,
    count(text) AS value_count,
    CASE
        WHEN bool_and(is_bigint) THEN 'bigint'
        WHEN bool_and(is_double) THEN 'double'
        WHEN bool_and(is_date) THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM cells LEFT JOIN typed USING (file_id, column_no)
WHERE line_no = 0
GROUP BY ALL
