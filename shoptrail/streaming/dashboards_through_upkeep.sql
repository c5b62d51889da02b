WITH arrivals AS MATERIALIZED (
    SELECT full_visitor_id, channel_grouping, hit_type, product_name, true AS is_early FROM lake_hits
    UNION ALL
    SELECT full_visitor_id, channel_grouping, hit_type, product_name,
        msg_time < TIMESTAMPTZ '2025-05-05 00:00:00+00'
    FROM (${message_hits}) WHERE has_content
), requesters AS (
    SELECT full_visitor_id, true AS has_asked,
        bool_or(requested_at < TIMESTAMPTZ '2025-05-05 00:00:00+00') AS asked_early
    FROM erasure_requests GROUP BY full_visitor_id
), fates AS MATERIALIZED (
    SELECT *, is_early AND coalesce(asked_early, false) AS erased_early
    FROM arrivals LEFT JOIN requesters USING (full_visitor_id)
)
SELECT unnest([1, 2]) AS stage, *
FROM (WITH lake_hits AS (FROM fates WHERE is_early) FROM (${dashboard}))
UNION ALL
SELECT 3, * FROM (WITH lake_hits AS (FROM fates WHERE is_early AND NOT erased_early) FROM (${dashboard}))
UNION ALL
SELECT 4, * FROM (WITH lake_hits AS (FROM fates WHERE NOT erased_early) FROM (${dashboard}))
UNION ALL
SELECT 5, * FROM (WITH lake_hits AS (FROM fates WHERE has_asked IS NULL) FROM (${dashboard}))
