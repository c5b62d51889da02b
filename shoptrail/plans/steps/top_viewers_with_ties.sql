SELECT *, CAST(rank() OVER (ORDER BY unique_view_count DESC) AS INT) AS rank
FROM (${viewers_per_product})
QUALIFY rank <= 5
