-- The non-empty lines of the routed files with their cells. The header has line_no 0.
WITH split AS (
    SELECT
        * EXCLUDE (content),
        [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{feff}', ''), '\r?\n')
            IF line != ''] AS lines
    FROM routed_files
), numbered AS (
    SELECT
        * EXCLUDE (lines),
        unnest(lines) AS line_text,
        unnest(range(len(lines)))::INTEGER AS line_no
    FROM split
), celled AS (
    SELECT
        *,
        [
            if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
    FROM numbered
)
SELECT celled.*, headers.header
FROM celled JOIN (SELECT file_id, cells AS header FROM celled WHERE line_no = 0) AS headers
    USING (file_id)
