WITH rules AS (
    SELECT * FROM value_recodes
    QUALIFY recode_id = max(recode_id) OVER (PARTITION BY field_name, old_value)
),
changes AS (SELECT * FROM rules WHERE new_value IS DISTINCT FROM old_value)
SELECT hit.* REPLACE (
        if(a.recode_id IS NULL, country, a.new_value) AS country,
        if(b.recode_id IS NULL, city, b.new_value) AS city,
        if(c.recode_id IS NULL, channel_grouping, c.new_value) AS channel_grouping
    ),
    CAST(list_count([a.recode_id, b.recode_id, c.recode_id]) AS INT) AS fields_changed
FROM lake_hits AS hit
LEFT JOIN changes AS a ON a.field_name = 'country' AND a.old_value = country
LEFT JOIN changes AS b ON b.field_name = 'city' AND b.old_value = city
LEFT JOIN changes AS c ON c.field_name = 'channel_grouping' AND c.old_value = channel_grouping
