-- Every export record with the cell under each wire name of its own file's header.
WITH lines AS (${export_cells})
SELECT record.file_id, record.line_no,
    <<record.cells[len(header.cells) + 1 - list_position(list_reverse(header.cells), '{wire_name}')] AS {name}>>
FROM lines AS record
JOIN lines AS header ON header.file_id = record.file_id AND header.is_header
WHERE NOT record.is_header AND record.line_text <> ''
