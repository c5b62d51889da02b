SELECT channel_grouping, count(DISTINCT full_visitor_id) AS unique_visitors
FROM lake_hits
GROUP BY channel_grouping
ORDER BY channel_grouping DESC NULLS LAST
