-- uses: article_texts as texts, bags
SELECT model_name, month,
    count(DISTINCT id) AS n_articles,
    sum(tf)::BIGINT AS n_tokens,
    sum(if(term_id IS NULL, tf, 0))::BIGINT AS n_unknown,
    count(DISTINCT term) FILTER (term_id IS NULL) AS n_unknown_terms,
    sum(if(term_id IS NULL, tf, 0)) / sum(tf) AS unknown_share,
    count(DISTINCT id) - count(DISTINCT id) FILTER (term_id IS NOT NULL) AS n_blind
FROM (
    SELECT id, term, tf, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
        unnest((SELECT list(DISTINCT model_name) FROM saved_vocab)) AS model_name
    FROM bags JOIN corpus USING (id)
) LEFT JOIN saved_vocab USING (model_name, term)
GROUP BY model_name, month
