-- uses: article_texts as texts, ranked_terms
SELECT term_id, term FROM ranked_terms WHERE term_id < 262144
