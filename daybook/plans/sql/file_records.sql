-- The data lines of all files with the right header, each cell also read as a date and a number.
WITH parsed AS (
    SELECT
        file_id, is_landed, source, run_date, received_at, site_id, line_no, cells,
        [try_cast(regexp_extract(cell, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) FOR cell IN cells]
            AS days,
        [
            try_cast(regexp_extract(cell, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                AS DOUBLE)
            FOR cell IN cells
        ] AS decimals
    FROM file_lines
    WHERE header = expected_header AND line_no > 0
)
SELECT
    file_id, is_landed, source, run_date, received_at, site_id, line_no,
    [nullif(cell, '') FOR cell IN cells] AS texts,
    [if(year(day) > 0, day, NULL) FOR day IN days] AS dates,
    [if(isfinite(x), x, NULL) FOR x IN decimals] AS numbers,
    [if(x = floor(x), try_cast(x AS INTEGER), NULL) FOR x IN decimals] AS counts
FROM parsed
