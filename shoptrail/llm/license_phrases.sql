WITH cut AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM cut),
places AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER along] = ['cc', 'by'] THEN 'cc-by'
        WHEN list(word) OVER three = ['general', 'public', 'license'] THEN 'gpl'
        WHEN list(word) OVER three = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place),
        three AS (along ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM cut LEFT JOIN places USING (doc_id)
GROUP BY doc_id
