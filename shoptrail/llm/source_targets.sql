WITH sized AS (SELECT doc_id, source, len(words) AS size FROM (${document_words})),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
-- The words per unit of weight, if just the sources before this one are used up.
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER along - source_size))
        / (sum(weight) OVER () - sum(weight) OVER along + weight) AS level
    FROM sources
    WINDOW along AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
