-- Every message with the hit that it stands for, and whether that has any content.
WITH texts AS (${message_texts})
SELECT *, coalesce(<<nullif(CAST({name} AS VARCHAR), 'None')>>) IS NOT NULL AS has_content
FROM (${typed_texts})
