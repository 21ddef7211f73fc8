-- uses: article_texts as texts, term_weights
SELECT id AS article_id, term_id, term, tf FROM term_weights
