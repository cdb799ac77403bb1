-- Each site's newest file with the right header, per source.
WITH newest AS (
    SELECT file_id FROM file_lines
    WHERE line_no = 0 AND header = expected_header
    QUALIFY row_number() OVER (
        PARTITION BY source, site_id ORDER BY run_date DESC, received_at DESC, file_id DESC) = 1
), days AS (
    SELECT *, try_cast(regexp_extract(
        cells[list_position(header, 'date')], '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS day
    FROM file_lines JOIN newest USING (file_id)
)
SELECT source, site_id, file_id, run_date,
    count(*) - 1 AS row_count, max(day) FILTER (year(day) > 0) AS last_date
FROM days
GROUP BY ALL
