WITH counted AS (
    SELECT field_name, old_value, count(*) AS hits,
        trim(regexp_replace(lower(old_value), ' +', ' ', 'g'), ' ') AS form
    FROM lake_hits UNPIVOT (old_value FOR field_name IN (country, city, channel_grouping))
    WHERE old_value <> 'None' AND form <> ''
    GROUP BY field_name, old_value
), forms AS (
    SELECT field_name, form, sum(hits) AS form_hits,
        first(old_value ORDER BY hits DESC, old_value) AS spelling,
        [form] || [form[:gap] || form[gap + 2:] FOR gap IN range(length(form)) IF length(form) >= 5] AS stems
    FROM counted
    GROUP BY field_name, form
), typos AS (
    SELECT own.field_name, own.form,
        first(other.spelling ORDER BY other.form_hits DESC, other.spelling) AS meant
    FROM forms AS own JOIN forms AS other USING (field_name)
    WHERE list_has_any(own.stems, other.stems) AND other.form_hits >= 10 * own.form_hits
    GROUP BY ALL
)
SELECT field_name, old_value, coalesce(meant, spelling) AS new_value,
    if(meant IS NULL, 'format', 'typo') AS kind, hits,
    EXISTS (
        FROM value_recodes AS rule
        WHERE rule.field_name = counted.field_name AND rule.old_value = counted.old_value
    ) AS has_rule
FROM counted JOIN forms USING (field_name, form) LEFT JOIN typos USING (field_name, form)
WHERE old_value <> coalesce(meant, spelling)
