WITH members AS (
    SELECT full_visitor_id, channel_grouping, count(*) OVER (PARTITION BY channel_grouping) AS audience
    FROM lake_hits WHERE full_visitor_id IS NOT NULL AND channel_grouping IS NOT NULL
    GROUP BY full_visitor_id, channel_grouping
)
SELECT a.channel_grouping AS channel_a, b.channel_grouping AS channel_b,
    a.audience AS visitors_a, b.audience AS visitors_b, count(*) AS shared_visitors,
    count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM members AS a
JOIN members AS b ON a.full_visitor_id = b.full_visitor_id AND a.channel_grouping < b.channel_grouping
GROUP BY 1, 2, 3, 4
