-- uses: article_texts as texts, term_weights
SELECT id AS article_id, term, tfidf FROM term_weights
