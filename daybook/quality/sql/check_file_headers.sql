-- How each routed file's header compares with the expected one.
WITH headers AS (
    SELECT file_id, header FROM file_lines WHERE line_no = 0
), compared AS (
    SELECT *, [name FOR name IN expected_header IF NOT list_contains(coalesce(header, []), name)]
        AS absent
    FROM routed_files LEFT JOIN headers USING (file_id)
)
SELECT
    file_id,
    source,
    CASE
        WHEN header IS NULL THEN 'empty'
        WHEN len(absent) > 0 THEN 'missing_columns'
        WHEN len(header) > len(expected_header) THEN 'extra_columns'
        WHEN header != expected_header THEN 'reordered'
        ELSE 'ok'
    END AS status,
    coalesce(array_to_string(absent, ','), '') AS missing_columns,
    status = 'ok' AS passed
FROM compared
