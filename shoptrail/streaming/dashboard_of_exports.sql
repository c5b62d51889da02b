WITH lake_hits AS (${export_hits})
SELECT * FROM (${dashboard})
