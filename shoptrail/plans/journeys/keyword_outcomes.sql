WITH searches AS (
    SELECT DISTINCT trim(regexp_replace(lower(search_keyword), ' +', ' ', 'g'), ' ') AS keyword,
        full_visitor_id, visit_id, hit_time,
        hit_time <= max(hit_time) FILTER (action_type = 6) OVER (PARTITION BY full_visitor_id, visit_id) AS buys
    FROM (${visit_hits})
)
SELECT keyword, count(*) AS searches, count(DISTINCT (full_visitor_id, visit_id)) AS visits,
    count(DISTINCT (full_visitor_id, visit_id)) FILTER (buys) AS buying_visits,
    buying_visits / visits AS conversion
FROM searches WHERE keyword <> ''
GROUP BY keyword
