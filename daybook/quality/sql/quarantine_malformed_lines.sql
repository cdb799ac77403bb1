-- The data lines whose number of cells differs from their own file's header.
SELECT
    file_id, line_no, source,
    len(header)::INTEGER AS header_cells, len(cells)::INTEGER AS found_cells, line_text
FROM file_lines
WHERE found_cells != header_cells
