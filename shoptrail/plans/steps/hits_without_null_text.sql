SELECT <<coalesce({name}, TRY_CAST('' AS {type})) AS {name}>> FROM lake_hits
