WITH lines AS (${export_cells}), known AS (SELECT [<<'{wire_name}'>>] AS wire_names)
SELECT header.file_id,
    CAST(len([n FOR n IN wire_names IF n NOT IN header.cells]) AS INT) AS missing_names,
    CAST(len([n FOR n IN header.cells IF n NOT IN wire_names]) AS INT) AS unknown_names,
    count(*) FILTER (line.line_text <> '') AS records,
    count(*) FILTER (line.line_text = '') AS empty_lines,
    count(*) FILTER (line.line_text <> '' AND len(line.cells) < len(header.cells)) AS short_records,
    count(*) FILTER (len(line.cells) > len(header.cells)) AS long_records,
    count(*) FILTER (line.line_text <> '' AND line.line_text = header.line_text) AS header_repeats,
    records - count(DISTINCT nullif(line.line_text, '')) AS repeated_records
FROM (SELECT *, (FROM known) AS wire_names FROM lines WHERE is_header) AS header
LEFT JOIN lines AS line ON line.file_id = header.file_id AND NOT line.is_header
GROUP BY 1, 2, 3
