-- uses: article_texts as texts, bags
SELECT id AS article_id, term_id, tf, tf * idf AS tfidf
FROM bags JOIN saved_vocab USING (term)
WHERE model_name = 'current'
