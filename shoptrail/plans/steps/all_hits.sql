SELECT * FROM lake_hits
