SELECT DISTINCT <<{name}>> FROM lake_hits
