SELECT * FROM lake_hits
QUALIFY row_number() OVER (
    PARTITION BY full_visitor_id, visit_id, hit_time, product_sku
    ORDER BY loaded_at, <<{name} NULLS FIRST>>
) = 1
