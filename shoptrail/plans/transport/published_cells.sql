-- The fields of each published export record. The JSON text is left out: its spelling is free.
SELECT 'sessions' AS topic, <<coalesce({name}, '') AS {name}>> FROM (${export_texts})
