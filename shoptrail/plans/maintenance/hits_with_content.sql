SELECT * FROM lake_hits
WHERE coalesce(<<nullif(nullif(CAST({name} AS VARCHAR), ''), 'None')>>) IS NOT NULL
