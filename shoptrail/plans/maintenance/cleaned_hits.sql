SELECT * REPLACE (CASE country WHEN 'Isareal' THEN 'Palestine' ELSE country END AS country),
    time_on_site / 60 AS time_on_site_minute
FROM (
    SELECT <<CASE WHEN CAST({name} AS VARCHAR) <> '' THEN {name} END AS {name}>>, loaded_at
    FROM (${hits_with_content})
)
