SELECT * REPLACE (CASE country WHEN 'Isareal' THEN 'Palestine' ELSE country END AS country),
    time_on_site / 60 AS time_on_site_minute
FROM (SELECT DISTINCT <<{name}>> FROM (${message_hits}) WHERE has_content)
