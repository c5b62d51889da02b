WITH cut AS (${document_words}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut),
runs AS (
    SELECT *, count(*) OVER ahead AS width, md5_number(string_agg(word, ' ') OVER ahead) AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (SELECT *, width = 50 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM runs),
kept AS (
    FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
),
rest AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM cut LEFT JOIN rest USING (doc_id)
