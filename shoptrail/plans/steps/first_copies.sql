SELECT <<{name}>>, min(loaded_at) AS loaded_at FROM lake_hits GROUP BY ALL
