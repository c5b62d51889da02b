WITH cleaned AS (${cleaned_hits}),
robots AS (WITH lake_hits AS (FROM cleaned) FROM (${fast_clickers})),
human AS (
    WITH lake_hits AS (FROM cleaned ANTI JOIN robots USING (full_visitor_id)) FROM (${first_versions})
)
FROM (WITH lake_hits AS (FROM human) FROM (${dashboard}))
