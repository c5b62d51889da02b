WITH cells AS (
    SELECT unnest([<<'{name}'>>]) AS field_name,
        unnest([<<sent.{name}>>]) AS text,
        unnest([<<typed.{name} IS NOT NULL>>]) AS fits
    FROM (${message_texts}) AS sent JOIN (${message_hits}) AS typed USING (msg_partition, msg_offset)
    WHERE sent.object IS NOT NULL
)
SELECT field_name,
    count(fits) FILTER (text IS NULL) AS absent,
    count(*) FILTER (text = '') AS blank,
    count(*) FILTER (text = 'None') AS placeholder,
    count(*) FILTER (text NOT IN ('', 'None') AND NOT fits) AS unfit,
    count(*) FILTER (text NOT IN ('', 'None') AND fits) AS usable
FROM (${field_names}) LEFT JOIN cells USING (field_name)
GROUP BY field_name
