-- uses: dump_texts as texts, term_weights
SELECT page_id AS id, revision, len(tokens)::INT AS n_tokens,
    coalesce(terms, 0)::INT AS n_terms, coalesce(mass, 0) AS tfidf_sum
FROM corpus LEFT JOIN (
    SELECT id, count(*) AS terms, sum(tfidf) AS mass FROM term_weights GROUP BY id
) USING (id)
