-- Whether a row named `sent` has the key of a stored row named `kept`.
sent.full_visitor_id IS NOT DISTINCT FROM nullif(kept.full_visitor_id, '')
AND sent.visit_id IS NOT DISTINCT FROM kept.visit_id
AND sent.hit_time IS NOT DISTINCT FROM kept.hit_time
AND sent.product_sku IS NOT DISTINCT FROM nullif(kept.product_sku, '')
