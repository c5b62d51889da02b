SELECT *, time_on_site / 60 AS time_on_site_minute FROM lake_hits
