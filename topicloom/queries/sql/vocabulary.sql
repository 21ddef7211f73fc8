-- uses: article_texts as texts, ranked_terms
SELECT term_id, term, tf, df FROM ranked_terms WHERE term_id < 25000
