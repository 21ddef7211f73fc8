-- uses: ranked_terms
SELECT id, term_id, term, bags.tf, bags.tf * idf AS tfidf
FROM bags JOIN ranked_terms USING (term)
WHERE term_id < 25000
