-- Every export line split into its unquoted cells.
SELECT *,
    line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    CASE WHEN line_text = '' THEN [] ELSE [
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] END AS cells
FROM export_lines
