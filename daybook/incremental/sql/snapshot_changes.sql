-- The data lines that a loadable file holds more or less often than the loadable file before it.
WITH lines AS (
    SELECT * FROM file_lines WHERE is_landed AND header = expected_header
), pairs AS (
    SELECT source, site_id, run_date,
        lag(run_date) OVER (PARTITION BY source, site_id ORDER BY run_date) AS previous_run_date
    FROM lines
    WHERE line_no = 0
    QUALIFY previous_run_date IS NOT NULL
)
SELECT
    source,
    site_id,
    pairs.run_date,
    line_text,
    previous_run_date,
    count(*) FILTER (lines.run_date = previous_run_date) AS old_count,
    count(*) FILTER (lines.run_date = pairs.run_date) AS new_count
FROM pairs JOIN lines USING (source, site_id)
WHERE line_no > 0
GROUP BY ALL
HAVING old_count != new_count
