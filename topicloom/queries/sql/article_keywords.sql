-- uses: article_texts as texts, term_weights
SELECT id AS article_id,
    (row_number() OVER (PARTITION BY id ORDER BY round(tfidf, 9) DESC, term))::INT AS rank,
    term, tfidf
FROM term_weights
WHERE tfidf > 0
QUALIFY rank <= 5
