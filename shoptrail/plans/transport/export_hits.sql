-- The hits with content that the export records stand for.
WITH texts AS (${export_texts})
SELECT * FROM (${typed_texts})
WHERE coalesce(<<nullif(CAST({name} AS VARCHAR), 'None')>>) IS NOT NULL
