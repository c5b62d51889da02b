-- The hit fields of the stored rows, with null for the empty text.
SELECT <<CASE WHEN CAST({name} AS VARCHAR) <> '' THEN {name} END AS {name}>> FROM lake_hits
