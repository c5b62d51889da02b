WITH counted AS (
    SELECT field_name, text, count(*) AS n
    FROM (
        SELECT unnest([<<'{name}'>>]) AS field_name, unnest([<<CAST({name} AS VARCHAR)>>]) AS text
        FROM lake_hits
    )
    GROUP BY ALL
)
SELECT field_name,
    coalesce(max(n) FILTER (text IS NULL), 0) AS null_rows,
    coalesce(max(n) FILTER (text = ''), 0) AS blank_rows,
    coalesce(max(n) FILTER (text = 'None'), 0) AS placeholder_rows,
    count(text) AS distinct_values,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_value_rows
FROM (${field_names}) LEFT JOIN counted USING (field_name)
GROUP BY field_name
