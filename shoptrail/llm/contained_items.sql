WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
cut AS (SELECT side, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts),
shingles AS (
    SELECT DISTINCT side, id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM cut WHERE len(words) > 0
),
items AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM shingles WHERE side = 'item')
SELECT d.id AS doc_id, i.id AS item_id, n AS n_shingles, count(*) AS n_shared, count(*) / n AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE d.side = 'document'
GROUP BY d.id, i.id, n
HAVING 100 * count(*) >= 75 * n
