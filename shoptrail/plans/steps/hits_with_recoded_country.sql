SELECT * REPLACE (CASE country WHEN 'Isareal' THEN 'Palestine' ELSE country END AS country) FROM lake_hits
