WITH loads AS (SELECT CAST(loaded_at AS DATE) AS loaded_on, full_visitor_id FROM lake_hits),
firsts AS (SELECT min(loaded_on) AS first_day FROM loads WHERE full_visitor_id IS NOT NULL GROUP BY full_visitor_id)
SELECT load_day,
    (SELECT count(*) FROM loads WHERE loaded_on <= load_day) AS product_views,
    (SELECT count(*) FROM firsts WHERE first_day <= load_day) AS unique_visitors,
    (SELECT count(*) FROM firsts WHERE first_day = load_day) AS new_visitors
FROM (SELECT DISTINCT loaded_on AS load_day FROM loads)
